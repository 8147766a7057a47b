from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from rollcall.frames import create_local_dataframe
from rollcall.llm import jobs
from rollcall.sources.store import Store
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    insulting,
    prose,
    row_multiset,
    with_conflicting_columns,
)

IDS, TOXIC = range(100, 500), range(400, 500)
ARTICLE = prose(500, 20_000)
NEAR_DUPLICATES = [
    (500, ARTICLE),
    (501, ARTICLE.replace("k", "K")),
    (502, f"{ARTICLE} Updated."),
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, (insulting if doc_id in TOXIC else prose)(doc_id), f"s{doc_id % 3}")
        for doc_id in IDS
    ]
    with_conflicting_columns(
        documents(spark, rows + NEAR_DUPLICATES + EDGE_CASE_ROWS)
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    label_rows = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(150, 480)]
    create_local_dataframe(spark, label_rows, "doc_id bigint, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def written(spark, corpus, tmp_path_factory) -> dict:
    """Run the pipeline once and return its input and each stage's output, keyed by name."""
    output_dir = tmp_path_factory.mktemp("stages")
    result = corpus_pipeline.run(spark, corpus, output_dir)
    stage_outputs = {
        name: Store(spark, output_dir).read(name) for name, _ in corpus_pipeline.STAGES
    }

    assert sorted(result.inputFiles()) == sorted(stage_outputs["packing"].inputFiles())
    return {"input": jobs.read_table(spark, corpus, "documents"), **stage_outputs}


def test_each_filter_removes_only_expected_rows(written):
    input_rows, non_toxic, exact_deduped, near_deduped = (
        row_multiset(df) for df in list(written.values())[:4]
    )

    assert input_rows >= non_toxic >= exact_deduped >= near_deduped
    assert Counter(row[0] for row in input_rows - non_toxic) == Counter(TOXIC)
    assert Counter(row[0] for row in non_toxic - exact_deduped) == Counter(
        [500, 1, 4, 5, 10, None]
    )
    assert Counter(row[0] for row in exact_deduped - near_deduped) == Counter([502, 3])


def test_packing_includes_every_upsampled_row(written):
    mixed_rows = row_multiset(written["source_mixing"])

    assert (
        set(mixed_rows) <= set(row_multiset(written["simhash_near_dedup"]))
        and max(mixed_rows.values()) == 3
    )
    assert row_multiset(
        written["packing"].filter("start = 0"), "doc_id"
    ) == row_multiset(written["source_mixing"], "doc_id")
    assert (
        written["packing"]
        .filter("offset + length > 4096 OR length(ids) != 4 * length")
        .isEmpty()
    )
    assert max(row_multiset(written["packing"], "sequence_id", "offset").values()) == 1


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_returns_same_schema_for_empty_input(spark, corpus, written, name, stage):
    result = stage(spark, written["input"].limit(0), corpus)

    assert result.collect() == [] and result.dtypes == written[name].dtypes
    assert name == "packing" or result.dtypes == written["input"].dtypes
