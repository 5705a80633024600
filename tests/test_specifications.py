"""Compare each query with its SQL specification on sample, adversarial and empty feeds."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lotbook.reports import REPORTS
from lotbook.sources.scratch import scratch_scope
from tests.comparing import SPECS, assert_matches_spec
from tests.hostile import write_empty_feeds, write_adversarial_data

# These queries are approximate; test_estimates.py checks their error bounds.
ESTIMATES = {"approx_daily_reach", "approx_ingest_lag", "incomplete_ledger_risk"}
# The catalog's text is not derived from the feeds; test_maintenance.py covers it.
QUERIES_WITHOUT_SPEC = {*ESTIMATES, "publish_with_catalog"}


@pytest.fixture(scope="module")
def comparisons(request, session, sample_dir, tmp_path_factory):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    data_dirs = {
        "sample": sample_dir,
        "hostile": write_adversarial_data(tmp_path_factory.mktemp("hostile"), seed=1),
        "empty": write_empty_feeds(tmp_path_factory.mktemp("empty")),
    }

    def compare(name, feeds):
        with scratch_scope(session):
            assert_matches_spec(
                REPORTS[name](session, data_dirs[feeds]), name, data_dirs[feeds]
            )

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["feeds"])
        for item in request.session.items
        if item.module is request.module and "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(compare, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


def test_every_exact_query_has_a_spec():
    assert {name for name in REPORTS if name not in SPECS} == QUERIES_WITHOUT_SPEC


@pytest.mark.parametrize("feeds", ["sample", "hostile", "empty"])
@pytest.mark.parametrize(
    "name", [name for name in REPORTS if name not in QUERIES_WITHOUT_SPEC]
)
def test_query_matches_spec(comparisons, name, feeds):
    comparisons[name, feeds].result()
