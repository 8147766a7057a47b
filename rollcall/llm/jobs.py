"""Jobs that run each operator with production settings on a directory of Parquet tables.

The tables are `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic) and
`embeddings` (vec_id, embedding, label). Each job reports on every row, with checksums in place of large outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from rollcall.llm import mixing
from rollcall.llm.embedding_dedup import find_near_duplicate_vectors
from rollcall.llm.exact_dedup import DigestIndex
from rollcall.llm.packing import pack_chunks
from rollcall.llm.pseudo_likelihood import fit_masked_model
from rollcall.llm.quality import score_quality
from rollcall.llm.secret_scan import BASE_RULES, BlobLedger
from rollcall.llm.sharding import assign_shards
from rollcall.llm.simhash import find_near_duplicates
from rollcall.llm.text import sanitized_text
from rollcall.llm.token_ids import tokenize_and_chunk
from rollcall.llm.toxicity import ToxicityModel, fit_toxicity
from rollcall.sources.files import escape_glob
from rollcall.sources.scratch import materialize

COSINE_THRESHOLD = 0.93
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
SOURCE_WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 4096
END_ID = 2
SHARDS = 24

# DuckDB equivalent of `exact_duplicates`.
EXACT_DUPLICATES_SQL = """
WITH digests AS (
    SELECT
        doc_id,
        sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
SELECT
    doc_id,
    max(doc_id) OVER equal_texts AS keep_id,
    count(*) OVER equal_texts AS group_size,
    doc_id = max(doc_id) OVER equal_texts AS kept,
    text_sha256
FROM digests
WINDOW equal_texts AS (PARTITION BY text_sha256)
"""


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{location}/{name}.parquet"))


def is_held_out() -> Column:
    """Return true for the third of documents whose labels are held out from training to measure accuracy."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def train_toxicity_model(spark: SparkSession, location: str) -> ToxicityModel:
    return fit_toxicity(
        read_table(spark, location, "documents"),
        _read_training_labels(spark, location, "toxic"),
    )


def build_token_chunks(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenize and chunk `docs` for training sequences. The default tokenizer is loaded from `$TOKENIZER_DIR`."""
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_and_chunk(docs, tokenizer_file, SEQUENCE_LENGTH, END_ID)


def embedding_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Cluster each label's embeddings linked by cosine similarity of at least 0.93, and keep one per cluster."""
    return find_near_duplicate_vectors(
        read_table(spark, location, "embeddings"), COSINE_THRESHOLD
    )


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score every document's quality with co-trained content and metadata classifiers."""
    scores = score_quality(
        read_table(spark, location, "documents"),
        _read_training_labels(spark, location, "quality"),
    )
    return _with_held_out_flag(scores)


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score every document's toxicity by comparing Kneser-Ney models of toxic and non-toxic text."""
    return _with_held_out_flag(
        train_toxicity_model(spark, location).score(
            read_table(spark, location, "documents")
        )
    )


def packed_pieces(
    spark: SparkSession, location: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into 4096-token sequences and return each chunk's position and token id checksum."""
    chunks = build_token_chunks(
        read_table(spark, location, "documents"), tokenizer_file
    )
    checksummed = chunks.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_chunks(checksummed, SEQUENCE_LENGTH)


def likelihood_scores(spark: SparkSession, location: str) -> DataFrame:
    """Train a masked language model on all documents, and score each by its pseudo-likelihood."""
    return fit_masked_model(read_table(spark, location, "documents")).score()


def exact_duplicates(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Return each document's exact deduplication decision. `target` persists the digest index for later runs."""
    return (
        DigestIndex(spark, target)
        .take_in(read_table(spark, location, "documents"))
        .drop("text_hash")
    )


def secret_findings(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Count and locate the secrets in every document. `target` persists the ledger of scanned texts for later runs."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    scanned = BlobLedger(spark, target).scan(read_table(spark, location, "documents"))
    return scanned.select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def shard_places(
    spark: SparkSession, location: str, shards: int = SHARDS, seed: int = 0
) -> DataFrame:
    """Shuffle all documents into shards and return each document's shard, slot, stored size and checksum.

    The balancing strategy (`law`) is `rows`: shard row counts differ by at most one. Adding a shard moves
    most rows, so `grown_shard` is null. The stored size is the UTF-8 byte count plus 8 bytes for the length.
    """
    records = read_table(spark, location, "documents").select(
        "doc_id",
        (octet_length(sanitized_text()).cast("long") + 8).alias("size"),
        crc32(sanitized_text()).alias("text_crc32"),
    )
    return assign_shards(records, shards, seed, order=records.columns).selectExpr(
        *records.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def simhash_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Cluster documents whose SimHash fingerprints are linked by a Hamming distance of at most three."""
    groups = find_near_duplicates(
        read_table(spark, location, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    ).drop("text_hash")


def source_mix(spark: SparkSession, location: str, seed: int = 0) -> DataFrame:
    """Assign source weights 5, 2, 1 round-robin and return the number of words sampled from each document."""
    sizes = read_table(spark, location, "documents").select(
        "doc_id", "source", mixing.word_count().alias("size")
    )
    sizes = materialize(sizes, "sizes")
    rates = mixing.compute_source_rates(
        sizes, SOURCE_WEIGHTS, MAX_REPEATS, size=col("size")
    )
    return mixing.with_copy_counts(sizes, rates, seed).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def _read_training_labels(spark: SparkSession, location: str, column: str) -> DataFrame:
    return (
        read_table(spark, location, "labels")
        .filter(~is_held_out())
        .select("doc_id", col(column).alias("label"))
    )


def _with_held_out_flag(scores: DataFrame) -> DataFrame:
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), *scores.drop("doc_id").columns
    )
