"""Tests that each query matches its DuckDB reference SQL, where one exists."""

import importlib
import importlib.util

import pytest

from tallyband.plans.catalog import QUERIES
from tests.comparing import assert_matches_sql


def get_sql_statement(name: str) -> str | None:
    module = f"{QUERIES[name].__module__.rpartition('.')[0]}.duckdb_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if get_sql_statement(name)])
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, data_dir), get_sql_statement(name), data_dir
    )
