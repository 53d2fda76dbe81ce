"""Compare each query with its reference SQL, where available, on sample, edge-case and empty tables."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from chainsieve.plans.catalog import all_queries
from tests.support import assert_same_table, run_sql, side_by_side

QUERIES = all_queries()


def get_reference_sql(query_name: str) -> str | None:
    module_name = f"{QUERIES[query_name].__module__}_sql"
    return (
        getattr(import_module(module_name), query_name.upper(), None)
        if find_spec(module_name)
        else None
    )


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, empty_dir) -> dict[str, str]:
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def running(request, spark, folders):
    with side_by_side(
        request, lambda name, tables: QUERIES[name](spark, folders[tables]).toArrow()
    ) as futures:
        yield futures


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(request, running, folders, name, tables):
    assert_same_table(
        running[request.node].result(),
        run_sql(get_reference_sql(name), folders[tables]),
    )
