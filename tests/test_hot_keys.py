"""Check that skew-aware operators match their standard equivalents and spread hot keys across partitions."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    desc_nulls_last,
    expr,
    lag,
    lit,
    row_number,
    spark_partition_id,
)

from quayline.operators.components import connected_components
from quayline.operators.hot_keys import find_hot_keys
from quayline.operators.joins import lookup_join, salted_join
from quayline.operators.ordered import with_range_slices, with_row_number, with_previous
from quayline.plans.forecasts.queries import forecast_revisions, forecast_version_rank
from quayline.plans.forecasts.sql import (
    FORECAST_REVISIONS_SQL,
    FORECAST_VERSION_RANK_SQL,
)
from quayline.plans.nps.queries import nps_version_history
from quayline.plans.nps.sql import NPS_VERSION_HISTORY_SQL
from quayline.plans.sessions.active_users import count_by_period
from quayline.plans.sessions.activity import Sessions
from quayline.sources.datasets import read_dataset
from tests.odd_data import write_datasets
from tests.support import (
    assert_matches_sql,
    at,
    to_multiset,
    get_final_plan,
    make_df,
    settings,
)


@pytest.fixture(autouse=True)
def as_on_a_cluster(spark):
    """Prevent small test data from being broadcast or coalesced into a single partition."""
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield


@pytest.fixture
def skewed(spark):
    df = spark.range(0, 6000, 1, 8)
    return df.selectExpr(
        "IF(id % 3 > 0, 0, id % 500) AS key", "id", "hash(id) AS value"
    )


def max_partition_share(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_with_aggregate_uses_aqe_skew_join(spark, skewed, how):
    thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    }
    with settings(spark, thresholds):
        assert "skew=true" in get_final_plan(
            lookup_join(skewed, skewed.groupBy("key").count(), ["key"], how)
        )


def test_salted_join_spreads_duplicate_rows_across_partitions(spark, skewed):
    duplicates_df = skewed.select("key").union(
        make_df(spark, [(None,)] * 3000, "key BIGINT")
    )
    lookup_df = make_df(
        spark, [(0, "a"), (0, "b"), (3, "c"), (None, "d")], "key BIGINT, label STRING"
    )
    joined = salted_join(duplicates_df, lookup_df, "key")
    assert to_multiset(joined) == to_multiset(duplicates_df.join(lookup_df, "key"))
    assert max_partition_share(joined) < 0.4


def test_range_slices_are_balanced_with_tied_sort_keys(skewed):
    tied_df = skewed.withColumn("value", lit(1))
    assert max_partition_share(with_range_slices(tied_df, ["key"], ["value"])) < 0.25


@pytest.mark.parametrize("slicing", ["range", "bucket"])
def test_with_previous_matches_window_lag(skewed, slicing):
    df = skewed.withColumn("value", expr("nullif(value % 4, 0)"))
    sliced = with_range_slices(df, ["key"], ["id"])
    if slicing == "bucket":
        sliced = df.withColumn("slice", expr("id DIV 7"))
    expected = df.withColumn(
        "before", lag("value").over(Window.partitionBy("key").orderBy("id"))
    )
    assert to_multiset(
        with_previous(sliced, ["key"], ["id"], "value", "before")
    ) == to_multiset(expected)


def test_with_row_number_matches_window_row_number(skewed):
    df = skewed.selectExpr("key", "nullif(value % 3, 0) AS value")
    order_by = [desc_nulls_last("value")]
    expected = df.withColumn(
        "n", row_number().over(Window.partitionBy("key").orderBy(*order_by))
    )
    assert to_multiset(with_row_number(df, ["key"], order_by, "n")) == to_multiset(
        expected
    )


def test_find_hot_keys_returns_only_keys_exceeding_partition_size(skewed):
    assert find_hot_keys(skewed, "key") == [0]
    assert find_hot_keys(skewed, "id") == find_hot_keys(skewed.limit(0), "key") == []


def test_forecast_versions_match_sql_with_skewed_location(spark, odd_folder):
    assert find_hot_keys(
        read_dataset(spark, odd_folder, "forecast_responses"), "location_id"
    )
    assert_matches_sql(
        forecast_revisions(spark, odd_folder), FORECAST_REVISIONS_SQL, odd_folder
    )
    assert_matches_sql(
        forecast_version_rank(spark, odd_folder), FORECAST_VERSION_RANK_SQL, odd_folder
    )


def test_nps_version_history_matches_sql_with_skewed_id(spark, tmp_path):
    rng = random.Random(2)
    changes = [
        (
            rng.choice([0, rng.randrange(40)]),
            None,
            rng.choice([None, None, 1]),
            None,
            None,
            timestamp,
        )
        for timestamp in (
            at("2022-01-01") + timedelta(microseconds=offset) for offset in range(400)
        )
    ]
    write_datasets(str(tmp_path), {"nps_changes": changes + changes[:50]})
    assert_matches_sql(
        nps_version_history(spark, str(tmp_path)),
        NPS_VERSION_HISTORY_SQL,
        str(tmp_path),
    )


def test_hot_session_is_spread_across_partitions_and_counted_once(skewed):
    sessions = Sessions(
        skewed.selectExpr(
            "string(key) AS sessionid",
            "TIMESTAMP_NTZ '2021-01-01' + id * INTERVAL 1 MINUTE AS ts",
        ),
        skewed.selectExpr("id AS userid", "string(key) AS sessionid"),
    )
    assert max_partition_share(sessions.by_day("userid", hot=["0"])) < 0.3
    assert to_multiset(
        count_by_period(sessions, ["month"]).select("user_count", "session_count")
    ) == to_multiset([(6000, 500)])


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(1500)]
    edges += [(-1, leaf) for leaf in range(2000, 2500)]
    edges += [
        (rng.randrange(3000, 3600), rng.randrange(3000, 3600)) for _ in range(350)
    ]
    edges += [(9000, 9000), (1, 0), (2**63 - 1, -(2**63))]

    expected: dict[int, set[int]] = {}
    for a, b in edges:
        if a != b:
            merged = expected.get(a, {a}) | expected.get(b, {b})
            expected.update(dict.fromkeys(merged, merged))

    actual: dict[int, list[int]] = {}
    for node, component in connected_components(
        make_df(spark, edges, "a BIGINT, b BIGINT")
    ).collect():
        actual.setdefault(component, []).append(node)
    assert sum(map(len, actual.values())) == len(expected)
    assert all(set(nodes) == expected[component] for component, nodes in actual.items())


def test_connected_components_merge_across_chunks_within_partition(spark):
    cycle_edges = spark.range(60).selectExpr("id AS a", "(id + 1) % 60 AS b")
    single_partition_conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "10",
    }
    with settings(spark, single_partition_conf):
        components = connected_components(cycle_edges, edges_per_chunk=20).collect()
    assert len(components) == 60
    assert len({row.component for row in components}) == 1


def test_salted_join_handles_right_side_skew(spark, skewed):
    keys_df = spark.range(500).selectExpr("id AS key", "-id AS mark")
    joined = salted_join(
        keys_df, skewed, "key", hot_in_other=find_hot_keys(skewed, "key")
    )
    assert to_multiset(joined) == to_multiset(keys_df.join(skewed, "key"))
    assert max_partition_share(joined) < 0.3
