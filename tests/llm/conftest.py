from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory) -> DataFrame:
    """Documents with nulls, empty and very long texts, duplicate rows and ids, and conflicting extra columns."""
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return documents(spark, [])
