import pytest

from quayline.plans.warehouse import rules
from quayline.sources.tables import Table
from quayline.sources.warehouse import Warehouse
from tests.support import to_multiset, crash_before_publishing, make_df

SCHEMA = "id INT, kind STRING"


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"{tmp_path}/the warehouse")


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, values, SCHEMA)


@pytest.mark.parametrize("partition_by", [None, "kind", "id % 2"])
def test_table_name_resolves_to_latest_commit(spark, warehouse, rows, partition_by):
    table = warehouse.table("shop.items", SCHEMA, partition_by).create_if_missing()
    assert spark.table("shop.items").collect() == []
    table.append(rows((1, "it's"), (2, None)))
    table.append(rows((3, "007")))
    with crash_before_publishing("items"):
        table.replace(rows((9, "lost")))
    assert to_multiset(spark.table("shop.items")) == to_multiset(
        [(1, "it's"), (2, None), (3, "007")]
    )
    update_df = rows((4, None))
    table.replace(update_df, partitions=partition_by and table.partitions_of(update_df))
    assert to_multiset(spark.table("shop.items")) == to_multiset(table.read())


def test_queries_read_commits_from_other_processes(spark, warehouse, rows):
    warehouse.table("shop.items").recreate(rows((1, "old")))
    for name in ("shop.items", "prices"):
        Table(spark, warehouse.table(name).path).recreate(rows((2, name)))
    query = "SELECT i.kind, p.kind AS other, id + :step FROM Shop.Items i JOIN prices p USING (id)"
    warehouse.store_query(query, "shop.report", {"step": 1})
    assert to_multiset(spark.table("shop.report")) == to_multiset(
        [("shop.items", "prices", 3)]
    )
    assert warehouse.names() == ["prices", "shop.items", "shop.report"]


def test_store_query_overwrites_its_source_table_atomically(spark, warehouse, rows):
    warehouse.table("shop.items").recreate(rows((1, "a")))
    warehouse.store_query("SELECT id + 1 AS next FROM shop.items", "shop.items")
    with pytest.raises(Exception, match="boom"):
        warehouse.store_query(
            "SELECT IF(next > 0, raise_error('boom'), 1) AS x FROM shop.items",
            "shop.items",
        )
    assert to_multiset(spark.table("shop.items")) == to_multiset([(2,)])


@pytest.mark.parametrize("name", ["../items", "a.b.c", "_published", "a b", ""])
def test_rejects_path_traversal_and_invalid_table_names(warehouse, name):
    with pytest.raises(ValueError, match="not of the form"):
        warehouse.table(name)


def test_rules_handle_duplicates_nulls_and_empty_tables(rows):
    tables = {
        "items": rows((1, "𠮟é"), (1, "ab "), (2, None), (None, None)),
        "known": rows((2,), (2,)),
        "none": rows(),
    }
    report_df = rules.check_tables(
        tables,
        [
            rules.UniqueRule("key", "items", ["id"]),
            rules.ForeignKeyRule("known", "items", ["id"], "known"),
            rules.required("filled", "items", "id"),
            rules.max_width("narrow", "items", "kind", 2),
            rules.UniqueRule("no keys", "none", ["id", "kind"]),
            rules.required("no rows", "none", "id"),
        ],
    )
    assert to_multiset(report_df.drop("table_name")) == to_multiset(
        [
            ("key", 4, 2, False),
            ("known", 4, 2, False),
            ("filled", 4, 1, False),
            ("narrow", 4, 1, False),
        ]
        + [("no keys", 0, 0, True), ("no rows", 0, 0, True)]
    )
