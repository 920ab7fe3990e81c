"""Compare every query that has an exact result against its reference SQL, run in DuckDB."""

import importlib

import pytest

from tests.support import assert_matches_sql


def get_queries_with_reference_sql():
    for domain in ("sessions", "nps", "forecasts", "names", "warehouse"):
        queries = importlib.import_module(f"quayline.plans.{domain}.queries")
        statements = vars(importlib.import_module(f"quayline.plans.{domain}.sql"))
        for name, query in vars(queries).items():
            if callable(query) and f"{name.upper()}_SQL" in statements:
                yield pytest.param(query, statements[f"{name.upper()}_SQL"], id=name)


@pytest.mark.parametrize(("query", "sql"), list(get_queries_with_reference_sql()))
def test_query_matches_reference_sql(spark, folder, query, sql):
    assert_matches_sql(query(spark, folder), sql, folder)
