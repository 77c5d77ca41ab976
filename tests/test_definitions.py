"""Every exact query against its plain SQL definition, on realistic and on hostile tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from sectorflow.definitions import list_definition_names
from sectorflow.queries import QUERIES
from sectorflow.warehouse import queries as warehouse
from tests.support import assert_rows_equal, run_definition

EXACT_QUERIES = sorted(set(QUERIES) & list_definition_names())


@pytest.fixture(scope="module")
def results(request, spark):
    """Futures of the selected cases, run side by side because small jobs leave most cores idle."""

    def run(name, folder):
        return QUERIES[name](spark, folder).toArrow()

    selected = [item for item in request.session.items if item.module is request.module]
    with ThreadPoolExecutor(4) as together, ThreadPoolExecutor(1) as in_turn:
        futures = {}
        for item in selected:
            name, landing = (
                item.callspec.params["name"],
                item.callspec.params["landing"],
            )
            shares_catalog = QUERIES[name].__module__ == warehouse.__name__
            pool = in_turn if shares_catalog else together
            futures[name, landing] = pool.submit(
                run, name, request.getfixturevalue(landing)
            )
        yield futures
        for future in futures.values():
            future.cancel()


@pytest.mark.parametrize("landing", ["odd_dir", "sample_dir"])
@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_equals_its_definition(request, results, name, landing):
    expected = run_definition(request.getfixturevalue(landing), name)
    assert len(expected) > 0, "these tables do not exercise the query"
    assert_rows_equal(results[name, landing].result(), expected)
