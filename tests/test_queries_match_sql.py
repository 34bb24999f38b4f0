"""Check that each query with reference SQL returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter

import pytest

from tempolake.catalog import discover_queries
from tests.helpers import assert_same_table, run_sql, load_reference_sql

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if load_reference_sql(query)
}
# Skip layer-to-layer jobs at scale: other queries already cover their large-table code paths.
LAYER_JOB_PREFIXES = (
    "source_",
    "ingest_",
    "silver_",
    "gold_",
    "scd2_",
    "fact_upsert_",
    "layer_",
    "rows_",
)
LAYER_JOB_PREFIXES += ("backfill_", "onboard_")
CASES = [
    (name, tables, "spark") for tables in ("small", "odd", "empty") for name in QUERIES
]
CASES += [
    (name, "odd", "at_scale")
    for name in QUERIES
    if not name.startswith(LAYER_JOB_PREFIXES)
]


@pytest.fixture(scope="module")
def results(request, spark, at_scale, folders):
    """Yield a future per selected case, run in a thread pool since small jobs mostly wait."""
    sessions = {"spark": spark, "at_scale": at_scale}

    def run_query(name, tables, session):
        return QUERIES[name](sessions[session], folders[tables]).toArrow()

    items = [item for item in request.session.items if item.module is request.module]
    cases = [
        itemgetter("name", "tables", "session")(item.callspec.params) for item in items
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name, tables, session", CASES)
def test_query_matches_reference_sql(results, folders, name, tables, session):
    expected = run_sql(folders[tables], load_reference_sql(QUERIES[name]))
    assert_same_table(results[name, tables, session].result(), expected)
