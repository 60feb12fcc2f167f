import pytest

from tests.support import read_rows
from tillroll.llm import jobs
from tillroll.llm.__main__ import main


def test_list_and_describe_cover_all_corpus_jobs(capsys):
    assert main(["list"]) == 0
    stdout = capsys.readouterr().out
    for name in jobs.__all__:
        assert f"  {name} " in stdout
        assert main(["describe", name]) == 0


@pytest.mark.usefixtures("spark")
def test_run_accepts_options_and_saves_result(data_root, output_dir):
    data_dir = str(data_root / "sf0.001")
    options = ["--set", "window=5", "--save", "leaks", "--show", "0"]
    path_args = ["--data", data_dir, "--output", output_dir]
    assert main(["run", "benchmark_contamination", *path_args, *options]) == 0
    assert len(read_rows(output_dir, "leaks")) == len(read_rows(data_dir, "documents"))
