"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from caretally.cli import main
from caretally.jobs import JOBS
from tests.support import get_sample_dir


def test_list_and_describe_cover_all_jobs(capsys):
    main(["list"])
    list_output = capsys.readouterr().out
    for name in JOBS:
        assert f"  {name} " in list_output
        main(["describe", name])


def test_all_jobs_are_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in JOBS if f"`{name}`" not in docs_text] == []


def test_run_applies_parameters_and_writes_result(spark, tmp_path):
    path_args = ["--input", get_sample_dir("sf0.001"), "--output", str(tmp_path)]
    main(
        [
            "run",
            "claims_balance_extremes",
            *path_args,
            "--format",
            "csv",
            "--set",
            "head=2",
            "--set",
            "tail=1",
        ]
    )
    assert spark.read.csv(str(tmp_path / "result"), header=True).count() == 3


def test_run_rejects_unknown_parameter_before_starting_spark(capsys):
    with pytest.raises(SystemExit):
        main(["run", "hours_rollup", "--input", "anywhere", "--set", "depth=2"])
    assert "no parameter depth" in capsys.readouterr().err
