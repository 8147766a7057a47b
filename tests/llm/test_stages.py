from __future__ import annotations

import pandas as pd
import pytest

from rollcall.llm.stages import Stage, run_stages
from rollcall.sources.files import HadoopFileSystem
from rollcall.sources.scratch import materialize


class RecordingFilterStages:
    """Factory for stages that drop doc IDs divisible by a given number and record their runs and scratch files."""

    def __init__(self):
        self.ran, self.scratch, self.broken = [], [], None

    def stages(self, *divisors: int) -> list[tuple[str, Stage]]:
        return [(f"without_{divisor}", self._stage(divisor)) for divisor in divisors]

    def _stage(self, divisor: int) -> Stage:
        def drop_multiples(spark, docs, location):
            self.ran.append(divisor)
            filtered_df = materialize(docs.where(f"doc_id % {divisor} != 0"), "kept")
            self.scratch += filtered_df.inputFiles()
            return (
                filtered_df.where("assert_true(doc_id < 0, 'stopped') IS NULL")
                if divisor == self.broken
                else filtered_df
            )

        return drop_multiples


@pytest.fixture
def run(spark, tmp_path):
    pd.DataFrame({"doc_id": range(12)}).to_parquet(tmp_path / "documents.parquet")
    return lambda stages: sorted(
        run_stages(spark, stages, tmp_path, tmp_path / "target").toPandas().doc_id
    )


def test_resumes_from_stage_that_failed_during_write(run):
    recorder = RecordingFilterStages()
    recorder.broken = 3
    with pytest.raises(Exception, match="stopped"):
        run(recorder.stages(2, 3, 5))
    recorder.broken = None

    assert run(recorder.stages(2, 3, 5)) == run(recorder.stages(2, 3, 5)) == [1, 7, 11]
    assert recorder.ran == [2, 3, 3, 5]


@pytest.mark.parametrize(
    "table, left", [("documents", [1, 5, 7, 11, 13]), ("labels", [1, 5, 7, 11])]
)
def test_changed_input_invalidates_all_stages(run, tmp_path, table, left):
    recorder = RecordingFilterStages()
    run(recorder.stages(2, 3))

    pd.DataFrame({"doc_id": range(14)}).to_parquet(tmp_path / f"{table}.parquet")

    assert run(recorder.stages(2, 3)) == left and recorder.ran == [2, 3, 2, 3]


def test_inserted_stage_invalidates_downstream_stages(run):
    recorder = RecordingFilterStages()
    run(recorder.stages(2, 5))

    assert run(recorder.stages(2, 3, 5)) == [1, 7, 11] and recorder.ran == [2, 5, 3, 5]


def test_completed_stage_cleans_up_scratch_files(spark, run):
    recorder = RecordingFilterStages()

    assert run(recorder.stages(1)) == []
    assert recorder.scratch and not any(
        map(HadoopFileSystem(spark).exists, recorder.scratch)
    )


def test_rejects_duplicate_stage_names(run):
    with pytest.raises(ValueError, match="name of its own"):
        run(RecordingFilterStages().stages(2, 2))
