"""Tests that each job with a reference SQL statement returns the same rows as that statement."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests import awkward_data
from tests.support import NO_BROADCASTS, assert_matches_sql, write_tables
from tillroll.jobs import all_jobs
from tillroll.session import session_settings
from tillroll.statements import has_statement

JOBS = {name: job for name, job in all_jobs().items() if has_statement(name)}

# Disable broadcast joins so small tables exercise the same code paths as large ones.
CONF_BY_DATASET = {"sample": {}, "odd_rows": NO_BROADCASTS, "empty": {}}


@pytest.fixture(scope="module")
def comparisons(
    request, spark, sample_dir, empty_dir, tmp_path_factory
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, because a single small job leaves most cores idle."""
    edge_case_dir = write_tables(
        tmp_path_factory.mktemp("odd"), **awkward_data.tables(seed=2)
    )
    data_dirs = {"sample": sample_dir, "odd_rows": edge_case_dir, "empty": empty_dir}

    def compare(name: str, dataset: str) -> None:
        session = spark.newSession()
        with session_settings(session, CONF_BY_DATASET[dataset]):
            assert_matches_sql(
                JOBS[name](session, data_dirs[dataset]), name, data_dirs[dataset]
            )

    selected = (test for test in request.session.items if test.module is request.module)
    cases = [
        (test.callspec.params["name"], test.callspec.params["tables"])
        for test in selected
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(compare, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", CONF_BY_DATASET)
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
