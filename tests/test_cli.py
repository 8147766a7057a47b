from __future__ import annotations

import pytest

from rollcall import cli


@pytest.mark.parametrize("name", cli.discover_jobs())
def test_help_shows_job_docstring(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([name, "--help"])

    assert exc_info.value.code == 0
    assert cli.discover_jobs()[name].__doc__.split()[0] in capsys.readouterr().out


def test_job_discovery_excludes_helpers():
    assert {"load_all_files", "stream_load_census"} <= set(cli.discover_jobs())
    assert not {"arrivals", "risk_scores", "write_models"} & set(cli.discover_jobs())


def test_prints_job_result(spark, tiny, capsys):
    cli.main(["attendance_by_region", tiny, "--year", "2024"])

    assert "Norte-occidente" in capsys.readouterr().out


def test_streaming_job_accepts_batch_size_and_row_limit_options(spark, tiny, capsys):
    cli.main(
        ["stream_internet_households", tiny, "--files-per-batch", "1", "--rows", "1"]
    )

    assert "only showing top 1 row" in capsys.readouterr().out
