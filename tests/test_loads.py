import random

import pytest
from pyspark.sql.functions import col, count, count_distinct

from quayline.operators import loads
from quayline.operators.checks import DataQualityError
from quayline.operators.distinct_counts import update_distinct_counts
from quayline.operators.latest import latest_per_key
from tests.support import to_multiset, crash_before_publishing, list_data_files, make_df

SCHEMA = "id INT, version INT, value STRING"
PARTITION_SPECS = [None, "version", "id DIV 4"]


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, values, SCHEMA)


def test_latest_per_key_keeps_entire_row_and_breaks_ties_by_value(rows):
    versions = rows(
        (1, 1, "z"), (1, 2, None), (2, None, "a"), (2, None, "b"), (None, 1, "n")
    )
    assert to_multiset(latest_per_key(versions, ["id"], ["version"])) == to_multiset(
        [(1, 2, None), (2, None, "b"), (None, 1, "n")]
    )


def test_full_refresh_rejects_empty_batches_and_duplicate_keys(new_table, rows):
    target = new_table("t", SCHEMA)
    loads.full_refresh(target, rows((1, 1, "a"), (1, 1, "a")))
    for batch in (rows(), rows((2, 1, "b"), (2, 2, "c"))):
        with pytest.raises(DataQualityError):
            loads.full_refresh(target, batch, keys=["id"])
    assert to_multiset(target.read()) == to_multiset([(1, 1, "a")] * 2)
    loads.full_refresh(target, rows(), allow_empty=True)
    assert target.read().isEmpty()


@pytest.mark.parametrize("layout", PARTITION_SPECS)
def test_upsert_keeps_latest_version_and_prefers_incoming_on_ties(
    new_table, rows, layout
):
    target = new_table("t", SCHEMA, layout)
    target.replace(rows(*[(key, 5, "stored") for key in range(1, 6)]), unique_by=["id"])
    batch = rows(
        (1, 6, "newer"),
        (2, 4, "older"),
        (3, 5, "a tie"),
        (4, None, "undated"),
        (6, None, "new"),
    )
    outcomes = loads.upsert_with_outcomes(target, batch, ["id"], ["version"]).select(
        "id", "outcome"
    )
    assert to_multiset(
        target.read().join(outcomes, "id").drop("version")
    ) == to_multiset(
        [
            (1, "newer", "replaced"),
            (2, "stored", "kept"),
            (3, "a tie", "replaced"),
            (4, "stored", "kept"),
            (5, "stored", "kept"),
            (6, "new", "inserted"),
        ]
    )


@pytest.mark.parametrize("partition_by", PARTITION_SPECS)
def test_mixed_loads_match_in_memory_reference(new_table, rows, partition_by):
    rng = random.Random(7)
    target, expected = new_table("t", SCHEMA, partition_by), []
    for operation in [
        "upsert",
        "upsert",
        "append",
        "upsert",
        "upsert",
        "groups",
        "upsert",
    ]:
        batch = [
            (rng.choice([None, *range(12)]), rng.randrange(5), rng.choice("ab"))
            for _ in range(4)
        ]
        if operation == "append":
            target.append(rows(*batch, *batch))
            expected += batch * 2
        elif operation == "groups":
            keys = {row[0] for row in batch} | {expected[0][0]}
            loads.replace_groups(target, rows(*batch), rows(*zip(keys)).select("id"))
            expected = [row for row in expected if row[0] not in keys] + batch
        else:
            loads.upsert(target, rows(*batch), ["id"], ["version"])
            candidates = [(row, False) for row in expected] + [
                (row, True) for row in batch
            ]
            candidates.sort(key=lambda pair: (pair[0][1], pair[1], pair[0][2]))
            expected = list({row[0]: row for row, _ in candidates}.values())
        assert to_multiset(target.read()) == to_multiset(expected), operation


def test_upsert_of_moved_key_rewrites_only_old_and_new_partitions(new_table, rows):
    target = new_table("t", SCHEMA, "version")
    loads.upsert(
        target, rows((1, 1, "a"), (2, 1, "b"), (3, 2, "c")), ["id"], ["version"]
    )
    files_before = list_data_files(target, "2")
    loads.upsert(target, rows((1, 3, "moved")), ["id"], ["version"])
    assert to_multiset(target.read()) == to_multiset(
        [(1, 3, "moved"), (2, 1, "b"), (3, 2, "c")]
    )
    assert list_data_files(target, "2") == files_before


def test_upsert_after_append_rewrites_only_partitions_with_duplicate_keys(
    new_table, rows
):
    target = new_table("t", SCHEMA, "version")
    target.append(rows((1, 1, "a"), (1, 3, "b"), (2, 2, "c")))
    files_before = list_data_files(target, "2")
    loads.upsert(target, rows(), ["id"], ["version"])
    assert to_multiset(target.read()) == to_multiset([(1, 3, "b"), (2, 2, "c")])
    assert list_data_files(target, "2") == files_before


def test_upsert_of_empty_batch_rewrites_no_files(new_table, rows):
    target = new_table("t", SCHEMA, "version")
    loads.upsert(target, rows((1, 1, "a")), ["id"], ["version"])
    files_before = list_data_files(target)
    loads.upsert(target, rows(), ["id"], ["version"])
    assert list_data_files(target) == files_before


@pytest.mark.parametrize("partition_by", PARTITION_SPECS)
def test_replace_where_keeps_rows_when_predicate_is_null(new_table, rows, partition_by):
    target = new_table("t", SCHEMA, partition_by)
    target.replace(rows((1, 1, "a"), (9, 2, "b"), (10, None, "c")))
    loads.replace_where(target, rows((2, 3, "d")), col("version") > 1)
    assert to_multiset(target.read()) == to_multiset(
        [(1, 1, "a"), (10, None, "c"), (2, 3, "d")]
    )


def test_distinct_counts_recover_from_crash_without_rewriting_other_groups(
    new_table, rows
):
    seen = new_table("seen", "id INT, value STRING", "id")
    counts = new_table("counts", "id INT, n BIGINT", "id")

    def update_counts(*values):
        update_distinct_counts(
            rows(*values), seen, counts, ["id"], count("*").alias("n")
        )

    update_counts((1, 0, "a"), (1, 0, "a"), (1, 0, None), (2, 0, "a"))
    files_before = list_data_files(counts, "2")
    with crash_before_publishing("counts"):
        update_counts((1, 0, None), (1, 0, "b"))
    for _ in range(2):
        update_counts((1, 0, None), (1, 0, "b"))
        assert to_multiset(counts.read()) == to_multiset([(1, 3), (2, 1)])
    assert list_data_files(counts, "2") == files_before


@pytest.mark.parametrize("partition_by", [None, "id", "id DIV 4"])
def test_distinct_counts_deduplicate_rows_including_nulls(
    new_table, rows, partition_by
):
    seen = new_table("seen", "id INT, value STRING", partition_by)
    counts = new_table("counts", "id INT, n BIGINT, known BIGINT", partition_by)
    aggregates = count("*").alias("n"), count_distinct("value").alias("known")
    null_rows = [(None, 0, None), (None, 0, ""), (1, 0, None)]
    for batch in (
        [],
        [*null_rows, *null_rows, (2, 0, "a")],
        [],
        [*null_rows, (1, 0, "a")],
    ):
        update_distinct_counts(rows(*batch), seen, counts, ["id"], *aggregates)
    assert to_multiset(counts.read()) == to_multiset(
        [(None, 2, 1), (1, 2, 1), (2, 1, 1)]
    )
    assert to_multiset(seen.read()) == to_multiset(
        [(None, None), (None, ""), (1, None), (1, "a"), (2, "a")]
    )


def test_append_missing_compacts_pinned_table(new_table, rows):
    target = new_table("t", SCHEMA, "id")
    for version in range(16):
        target.append(rows((1, version)))
    loads.append_missing(target.pinned(), rows((1, 0), (1, 16)), present=rows((1, 0)))
    assert (len(target.folders), target.read().count()) == (1, 17)
