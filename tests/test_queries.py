"""Compare each catalog query with its brute-force implementation and its SQL equivalent."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from dishledger.queries import sql
from dishledger.queries.catalog import QUERIES
from tests.brute_force.loads import JOURNAL_CUTOFFS
from tests.comparison import (
    BRUTE_FORCE,
    assert_matches_brute_force,
    assert_same_rows,
    run_sql,
)

EXACT_QUERIES = [name for name in QUERIES if name in BRUTE_FORCE]
QUERY_ARGUMENTS = {"warehouse_load_journal": {"cutoffs": JOURNAL_CUTOFFS}}


@pytest.fixture(scope="module")
def folders(awkward_dir, empty_dir, data_dir):
    return {
        "awkward": awkward_dir,
        "empty": empty_dir,
        "generated": str(data_dir / "sf0.001"),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield result futures for the selected tests. Queries run concurrently because each leaves most cores idle."""

    def run_query(data: str, name: str):
        return QUERIES[name](
            spark, folders[data], **QUERY_ARGUMENTS.get(name, {})
        ).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            (params["data"], params["name"]): pool.submit(run_query, **params)
            for params in selected_params
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data, name", [("awkward", name) for name in EXACT_QUERIES])
def test_query_matches_brute_force(results, folders, sources_in, data, name):
    result = results[data, name].result()
    assert result.num_rows > 0
    assert_matches_brute_force(name, result, sources_in(folders[data]))


@pytest.mark.parametrize(
    "data, name", [("generated", name) for name in sql.SQL_QUERY_NAMES]
)
def test_query_matches_sql(results, folders, data, name):
    result = results[data, name].result()
    expected = run_sql(sql.build_statement(name), folders[data])
    assert (result.schema.names, result.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(result, expected)


@pytest.mark.parametrize("data, name", [("empty", name) for name in QUERIES])
def test_query_handles_empty_sources(results, folders, sources_in, data, name):
    expected = (
        BRUTE_FORCE[name](sources_in(folders[data])) if name in EXACT_QUERIES else []
    )
    assert_same_rows(results[data, name].result(), expected)
