from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from quayline.llm import arrays, steps, tasks
from quayline.llm.id_ranges import IdRanges
from tests.support import to_multiset, make_df, settings

NO_AQE_OR_BROADCAST_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def max_partition_rows(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    skewed_df = spark.range(8000).selectExpr("id", "IF(id % 2 = 0, 0, id) AS key")
    counts_df = steps.stored(
        skewed_df.filter("key < 7000").groupBy("key").count(), "test"
    )
    with settings(spark, NO_AQE_OR_BROADCAST_SETTINGS):
        joined_df = steps.salted_join(
            skewed_df, counts_df, "key", "count", col("id"), "left"
        )
        assert to_multiset(joined_df) == to_multiset(
            skewed_df.join(counts_df, "key", "left")
        )
        assert max_partition_rows(joined_df) < 2200


def test_id_ranges_are_balanced_for_skewed_ids(spark):
    df = spark.range(4000).selectExpr("id * id * id * id AS key")
    numbered_df = IdRanges.of(df, "key").with_row_number(df, "number", ties=[])
    assert all(row.key == row.number**4 for row in numbered_df.collect())
    assert max_partition_rows(numbered_df) < 520


@pytest.mark.parametrize(
    "ids", [[], [5], [None, 1, 1, 1, 2, *range(2**62, 2**62 + 30)]]
)
def test_with_predecessor_lags_values_with_wraparound(spark, ids):
    df = make_df(spark, zip(ids, range(100)), "key BIGINT, value INT")
    result_df = IdRanges.of(df, "key").with_predecessor(df, "value", "before", "number")
    assert to_multiset(result_df) == to_multiset(
        (key, n, (n - 1) % len(ids), n) for n, key in enumerate(ids)
    )


def test_scratch_tables_are_deleted_on_failure(spark):
    with pytest.raises(ZeroDivisionError), steps.scratch_tables(
        spark.range(1), "test"
    ) as materialize:
        file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert file.exists()
        raise ZeroDivisionError
    assert not file.exists()


def test_slices_cover_a_batch_without_splitting_a_value():
    values = pa.array(
        ["a" * (tasks._SLICE_BYTES - 1), None, "b" * 3 * tasks._SLICE_BYTES, "", "c"]
    )
    assert list(tasks.slices(values)) == [slice(0, 3), slice(3, 5)]
    assert list(tasks.slices(values[:0])) == []


def test_duplicate_detection_is_exact_when_all_hashes_collide(monkeypatch):
    original_mix = arrays.mix
    monkeypatch.setattr(arrays, "mix", lambda seed: original_mix(seed) * (seed > 0))
    columns = [np.array([1, 2, 1, 2, 3, 2]), np.array([2, 1, 2, 1, 0, 2])]
    assert arrays.find_first_occurrences(columns).tolist() == [0, 1, 0, 1, 4, 5]
