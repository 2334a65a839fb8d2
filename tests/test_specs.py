"""Every job with a SQL spec must return the same result as that spec."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from anaquel.cli import get_jobs
from anaquel.operators.timeline import MIN_SLICE_ROWS
from anaquel.session import with_settings
from anaquel.specs import has_spec, build_spec_query
from tests.support import to_multiset, connect_to_tables

# The messy dataset runs in a time zone with DST transitions, with every hot key split into slices.
CONF_BY_DATASET = {
    "data_dir": {},
    "messy_dir": {
        MIN_SLICE_ROWS: "2",
        "spark.sql.session.timeZone": "America/Santiago",
    },
    "empty_dir": {},
}


@pytest.fixture(scope="module", params=CONF_BY_DATASET)
def runs(request, spark):
    """Yield the input directory and a result future for each selected job.

    Jobs run concurrently because a single job leaves cores idle on such small datasets.
    """
    input_dir = request.getfixturevalue(request.param)

    def run_job(name: str):
        result_df = get_jobs()[name](spark, input_dir)
        return result_df.columns, to_multiset(result_df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    job_names = [case["name"] for case in cases if case["runs"] == request.param]
    with with_settings(spark, CONF_BY_DATASET[request.param]), ThreadPoolExecutor(
        4
    ) as pool:
        yield input_dir, {name: pool.submit(run_job, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in get_jobs() if has_spec(name)])
def test_job_matches_sql_spec(runs, name):
    input_dir, futures = runs
    expected = connect_to_tables(input_dir).sql(build_spec_query(name))
    (columns, rows), expected_rows = futures[name].result(), to_multiset(
        expected.fetchall()
    )
    if name == "family_ranked_search":
        # Sums of logarithms differ slightly between the two engines due to floating-point rounding.
        rows = sorted(rows.elements())
        expected_rows = [
            (*row, pytest.approx(score, rel=1e-12))
            for *row, score in sorted(expected_rows.elements())
        ]
    assert (columns, rows) == (expected.columns, expected_rows)
