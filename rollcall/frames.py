"""Small helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as coefficients. NaN becomes null.

    Converting through Arrow produces a relation of known size that needs no Python worker.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    rows = list(rows)
    columns = [
        pa.array([row[i] for row in rows], field.type, from_pandas=True)
        for i, field in enumerate(arrow_schema)
    ]
    return spark.createDataFrame(
        pa.Table.from_arrays(columns, schema=arrow_schema), spark_schema
    )


def materialize_if_small(lookup_df: DataFrame, row_limit: int) -> DataFrame | None:
    """Eagerly collect a narrow table into a local DataFrame, or return None if it exceeds `row_limit` rows."""
    head = lookup_df.limit(row_limit + 1).toArrow()
    return (
        lookup_df.sparkSession.createDataFrame(head, lookup_df.schema)
        if head.num_rows <= row_limit
        else None
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_table_name(dfs_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Apply `union_all`, adding each DataFrame's name as a leading `table_name` column."""
    return union_all(
        df.select(lit(name).alias("table_name"), *df.columns)
        for name, df in dfs_by_name.items()
    )
