"""Operators that prepare a text corpus for training a language model.

They take DataFrames with an integer `doc_id` and a `text` (or a `vec_id` and an `embedding`), and
share these conventions:

- Null text is treated as an empty string, and text is never truncated, regardless of length.
- Empty input produces an empty result with the usual schema.
- Columns that an operator doesn't read can have any name. Filters pass them through unchanged. An
  operator that adds columns replaces those of the same name, as `withColumn` does.
- Intermediate tables are Parquet files under `spark.checkpoint.dir`, so losing an executor only reruns its tasks.
- Operators that process text in Python limit the session's Arrow batches to 4 MB, unless a limit is already set.

Each operator documents how it handles null ids, duplicate rows and ties. Nothing else in the library
imports this package.
"""
