"""Tests for the command-line interface."""

import pytest

from tests.support import make_raw_line_rows, read_rows
from tillroll.cli import main
from tillroll.jobs import all_jobs


def test_every_job_is_listed_and_described(capsys):
    assert main(["list"]) == 0
    listing = capsys.readouterr().out
    for name in all_jobs():
        assert f"  {name} " in listing
        assert main(["describe", name]) == 0


@pytest.mark.usefixtures("spark")
def test_run_accepts_options_and_saves_result(sample_dir, output_dir, capsys):
    path_args = ["--data", sample_dir, "--output", output_dir]
    assert (
        main(
            [
                "run",
                "top_brands_recent_month",
                *path_args,
                "--set",
                "k=2",
                "--save",
                "top",
            ]
        )
        == 0
    )
    assert len(read_rows(output_dir, "top")) == 2
    assert "receipts_scanned" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_malformed_data_prints_error_and_exits_nonzero(make_data, capsys):
    data_dir = make_data(user_docs=make_raw_line_rows("no json"))
    assert (
        main(["run", "json_landing", "--data", data_dir, "--set", "strict=true"]) == 1
    )
    assert "line 1 of day.json" in capsys.readouterr().err


@pytest.mark.parametrize(
    "arguments",
    [
        ["no_such_job"],
        ["empty_items", "--set", "k=2"],
        ["empty_items", "--save", "empty"],
    ],
)
def test_rejects_invalid_arguments_before_starting_spark(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(["run", *arguments, "--data", "anywhere"])


def test_custom_program_exposes_only_its_own_jobs(capsys):
    custom_jobs = {"empty_items": all_jobs()["empty_items"]}
    assert main(["describe", "empty_items"], jobs=custom_jobs, program="other") == 0
    with pytest.raises(SystemExit, match="2"):
        main(["describe", "quality_audit"], jobs=custom_jobs, program="other")
    assert "'other list'" in capsys.readouterr().err
