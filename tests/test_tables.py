from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType, StructType

from quayline.operators.checks import DataQualityError, has_rows
from quayline.operators.conform import column_with_default
from quayline.operators.upkeep import (
    compact,
    compact_fragmented_partitions,
    unused_folders,
)
from quayline.sources.folders import Folder, new_work_folder
from quayline.sources.tables import Table
from tests.support import to_multiset, list_data_files, get_final_plan, make_df

SCHEMA = "id INT, kind STRING"


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, values, SCHEMA)


def test_missing_table_reads_as_empty_until_first_load(new_table, rows):
    table = new_table("t", SCHEMA)
    assert not table.exists()
    assert table.read().dtypes == [("id", "int"), ("kind", "string")]
    assert table.read().isEmpty()
    table.append(rows((1, "a")))
    assert to_multiset(new_table("t").read()) == to_multiset([(1, "a")])


def test_reading_missing_table_without_schema_raises(new_table):
    with pytest.raises(FileNotFoundError):
        new_table("t").read()


def test_append_preserves_duplicates(new_table, rows):
    table = new_table("t", SCHEMA, "kind")
    for _ in range(2):
        table.append(rows((1, "a"), (2, None)))
    assert to_multiset(table.read()) == to_multiset([(1, "a"), (2, None)] * 2)


def test_reader_keeps_snapshot_when_table_is_overwritten_from_itself(new_table, rows):
    table = new_table("t", SCHEMA)
    table.replace(rows((1, "a")))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("id", col("id") + 1))
    assert to_multiset(snapshot_df) == to_multiset([(1, "a")])
    assert to_multiset(table.read()) == to_multiset([(2, "a")])


def test_failed_write_or_check_leaves_table_unchanged(spark, new_table, rows):
    table = new_table("t", SCHEMA)
    table.replace(rows((1, "a")), notes={"step": 1})
    files_before = list_data_files(table)
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "id", "IF(id = 99, raise_error('boom'), 'b') AS kind"
    )
    for write in (table.replace, table.append):
        with pytest.raises(Exception, match="boom"):
            write(failing_df, notes={"step": 2})
    with pytest.raises(DataQualityError):
        table.replace(rows(), checks=[has_rows])
    assert to_multiset(table.read()) == to_multiset([(1, "a")])
    assert table.notes == {"step": 1}
    assert list_data_files(table) == files_before


def test_concurrent_write_fails_without_overwriting_first_commit(new_table, rows):
    table = new_table("t", SCHEMA)
    with pytest.raises(FileExistsError):
        table.replace(
            rows((1, "slow")), checks=[lambda _: table.replace(rows((2, "fast")))]
        )
    assert to_multiset(table.read()) == to_multiset([(2, "fast")])


def test_write_from_stale_snapshot_fails(new_table, rows):
    table = new_table("t", SCHEMA)
    snapshot = table.pinned()
    table.append(rows((1, "meanwhile")))
    with pytest.raises(FileExistsError):
        snapshot.replace(snapshot.read())
    assert to_multiset(table.read()) == to_multiset([(1, "meanwhile")])


def test_partition_overwrite_handles_special_characters_and_nulls(new_table, rows):
    kinds = ["a b", "x=y/z", "50%", "é", "*", "{a,b}", None]
    table = new_table("folder with spaces", SCHEMA, "kind")
    table.replace(rows(*[(0, kind) for kind in kinds]))
    for kind in kinds:
        update_df = rows((1, kind))
        assert to_multiset(table.read(table.partitions_of(update_df))) == to_multiset(
            [(0, kind)]
        )
        table.replace(update_df, partitions=table.partitions_of(update_df))
    assert to_multiset(table.read()) == to_multiset((1, kind) for kind in kinds)


def test_adopt_does_not_copy_or_modify_external_files(new_table, rows, tmp_path):
    raw_path = tmp_path / "raw"
    rows((1, "a")).write.parquet(str(raw_path))
    files_before = sorted(raw_path.iterdir())
    table = new_table("t", SCHEMA, "kind").adopt(str(raw_path))
    assert not table.is_partitioned()
    table.replace(table.read())
    assert table.is_partitioned()
    assert sorted(raw_path.iterdir()) == files_before
    assert unused_folders(table) == []
    with pytest.raises(FileExistsError):
        table.adopt(str(raw_path))


def test_unused_folders_contain_exactly_the_overwritten_data(spark, new_table, rows):
    table = new_table("t", SCHEMA, "kind")
    table.replace(rows((0, "a")))
    table.replace(rows((1, "a"), (2, "b")))
    table.replace(rows((3, "a")), partitions=["a"])
    unused_df = spark.read.option("basePath", table.path).parquet(
        *unused_folders(table)
    )
    assert to_multiset(unused_df.select("id", "kind")) == to_multiset(
        [(0, "a"), (1, "a")]
    )


def test_compaction_preserves_rows_and_metadata(new_table, rows):
    table = new_table("t", SCHEMA)
    for step in range(3):
        table.append(rows((1, "a"), (2, "b")), notes={"step": step})
    compact(table)
    assert to_multiset(table.read()) == to_multiset([(1, "a"), (2, "b")] * 3)
    assert (len(list_data_files(table)), table.notes) == (1, {"step": 2})


def test_only_fragmented_partitions_are_compacted(new_table, rows):
    table = new_table("t", SCHEMA, "kind")
    for kind in "aaab":
        table.append(rows((1, kind)))
    files_before = list_data_files(table, "b")
    compact_fragmented_partitions(table, most_folders=2)
    assert to_multiset(table.read()) == to_multiset((1, kind) for kind in "aaab")
    assert (len(table.folders), list_data_files(table, "b")) == (2, files_before)


def test_partitioned_table_supports_pruning_and_plain_parquet_reads(
    spark, new_table, rows
):
    table = new_table("t", SCHEMA, "kind")
    table.replace(rows((1, "007"), (2, "b"), (3, None)))
    assert "PartitionFilters: [isnotnull(kind" in get_final_plan(
        table.read().filter("kind = 'b'")
    )
    assert to_multiset(table.read(["007"])) == to_multiset([(1, "007")])
    assert to_multiset(
        spark.read.parquet(table.path).select("id", "kind")
    ) == to_multiset(table.read())
    with pytest.raises(Exception, match="must not be empty"):
        table.append(rows((4, "")))


@pytest.mark.parametrize("partition_by", [None, "kind"])
def test_empty_append_commits_metadata_without_adding_folder(
    new_table, rows, tmp_path, partition_by
):
    table = new_table("t", SCHEMA, partition_by)
    table.append(rows((1, "a")))
    table.append(rows(), notes={"step": 2})
    assert (len(table.folders), len(list(tmp_path.glob("t/_load=*"))), table.notes) == (
        1,
        1,
        {"step": 2},
    )


def test_write_reads_one_manifest_without_listing_older_versions(new_table, rows):
    table = new_table("t", SCHEMA, "kind").create_if_missing()
    table.append(rows((1, "a")))
    with (
        mock.patch.object(
            Folder, "read_text", autospec=True, side_effect=Folder.read_text
        ) as mock_read_text,
        mock.patch.object(Folder, "last_name") as mock_last_name,
    ):
        table.replace(table.read(), partitions=["a"])
    assert (mock_read_text.call_count, mock_last_name.call_count) == (1, 0)


def test_varchar_limit_counts_characters_and_persists_with_table(spark, new_table):
    new_table("t", "name VARCHAR(2)").replace(make_df(spark, [("𠮟é",)], "name STRING"))
    with pytest.raises(Exception, match="longer than 2"):
        new_table("t").replace(make_df(spark, [("ab ",)], "name STRING"))
    assert to_multiset(new_table("t").read()) == to_multiset([("𠮟é",)])


def test_default_fills_omitted_column_but_not_explicit_null(spark, new_table):
    schema = StructType.fromDDL("id INT").add(
        column_with_default("level", IntegerType(), "7")
    )
    table = new_table("t", schema)
    table.append(make_df(spark, [(1,)], "id INT"))
    table.append(make_df(spark, [(None, 2)], "level INT, id INT"))
    assert to_multiset(table.read()) == to_multiset([(1, 7), (2, None)])


def test_recreate_replaces_schema(spark, new_table, rows):
    table = new_table("t", SCHEMA)
    table.replace(rows((1, "a")))
    table.recreate(spark.range(1).selectExpr("id + 0.5D"))
    assert to_multiset(table.read()) == to_multiset([(0.5,)])


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_work_folder(spark, "x")
    second_path = new_work_folder(spark, "x")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_path != second_path
    assert Path(first_path).is_relative_to(checkpoint_dir)
    assert not Table(spark, first_path).exists()
