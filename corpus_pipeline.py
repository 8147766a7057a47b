"""Pipeline that turns raw documents into packed training sequences.

The stages filter toxic documents, remove exact duplicates and near-duplicates, resample to the source
weights, then tokenize and pack. Every stage takes the session, the previous stage's output, and the
corpus directory.

All stages except the last return input rows unchanged, including any extra columns. In every stage,
null text is treated as empty, text is never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from rollcall.llm import jobs, mixing, packing, simhash
from rollcall.llm.exact_dedup import DigestIndex
from rollcall.llm.stages import run_stages


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows with a toxicity score below 0.7, using a model trained on the corpus's labelled documents."""
    return jobs.train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by case-insensitive text, keeping one row with the largest id. Null ids sort lowest."""
    return DigestIndex(spark).drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per cluster of SimHash near-duplicates. Null ids sort highest."""
    return simhash.drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights, emitting each row up to three times with the same id. Null counts as a source."""
    return mixing.mix(
        docs, mixing.compute_source_rates(docs, jobs.SOURCE_WEIGHTS, jobs.MAX_REPEATS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the chunks of every row, repeats included, with token ids and positions for `packing.assemble_sequences`."""
    return packing.pack_chunks(
        jobs.build_token_chunks(docs), jobs.SEQUENCE_LENGTH
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table. Each stage's output is written as Parquet and read by the next.

    If `target` is set, outputs persist in that store and an interrupted run resumes after its last completed stage.
    """
    return run_stages(spark, STAGES, sf_dir, target)
