"""Tests for the `list` and `run` CLI commands."""

import pytest
from pyspark.errors import AnalysisException

from releasewake.cli import main
from releasewake.plans.archive.merging import release_date_table
from tests.comparing import assert_rows_equal


def test_list_prints_job_descriptions(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions["comparison_series"]
        == "The data behind the before/after bar charts."
    )
    assert "stream_busy_windows" in descriptions


def test_run_writes_output_and_persists_tables(spark, forum, tmp_path):
    data_dir = forum(releases=[("alpha", 2020, 10, 3)]).folder
    command = [
        "run",
        "upsert_releases",
        "--data",
        data_dir,
        "--output",
        f"{tmp_path}/report",
    ]
    main([*command, "--store", f"{tmp_path}/table"])
    assert spark.read.parquet(f"{tmp_path}/report").first().action == "kept"
    assert_rows_equal(
        release_date_table(spark, f"{tmp_path}/table").read(), [("alpha", 2020, 10, 3)]
    )
    with pytest.raises(AnalysisException, match="already exists"):
        main(command)


def test_run_rejects_store_option_for_job_without_tables(tmp_path):
    with pytest.raises(SystemExit, match="keeps no tables"):
        main(
            [
                "run",
                "release_calendar",
                "--data",
                str(tmp_path),
                "--store",
                str(tmp_path),
            ]
        )
