"""Tests for physical plan properties that affect query scalability."""

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from quayline.cli import available_queries
from quayline.sources.datasets import read_documents
from tests.support import data_folder, get_final_plan, settings


@pytest.fixture
def plan_of(spark):
    """Yield a function returning a query's plan, using small input splits to simulate a cluster-scale dataset."""
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        yield lambda name: get_final_plan(
            available_queries()[name](spark, data_folder("sf0.001"))
        )


@pytest.fixture
def all_plans_of(plan_of):
    """Yield a function returning the plans for a query's result and all its intermediate table writes."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield lambda name: "\n".join([plan_of(name), *plans])


@pytest.mark.parametrize(
    "name",
    [
        "forecast_response_validation",
        "forecast_request_urls",
        "name_file_validation",
        "nps_staged_validation",
    ],
)
def test_row_level_checks_avoid_shuffles_and_python_udfs(plan_of, name):
    assert not re.search("Exchange|Python|Arrow", plan_of(name))


@pytest.mark.parametrize(
    "name", ["forecast_as_of", "forecast_fetch_gaps", "forecast_local_dates"]
)
def test_filters_do_not_duplicate_json_parsing(plan_of, name):
    parse_nodes = [node for node in plan_of(name).splitlines() if "from_json" in node]
    assert len(parse_nodes) == 2
    assert all("Generate" in node for node in parse_nodes)


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("nps_score", 1),
        ("forecast_fetch_gaps", 1),
        ("active_users_by_period", 2),
        ("channel_overlap", 2),
        ("channel_trend_similarity", 2),
        ("top_users_by_month", 2),
        ("nps_by_activity", 3),
        ("nps_by_channel", 3),
    ],
)
def test_each_table_is_scanned_once_without_cartesian_joins(plan_of, name, scans):
    plan = plan_of(name)
    assert plan.count("FileScan") == scans
    assert not re.search("CartesianProduct|NestedLoopJoin", plan)


def test_period_counts_shuffle_each_input_and_join_result_once(spark, plan_of):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of("active_users_by_period")
    assert (
        len(re.findall(r"Exchange hashpartitioning\([^)]*(sessionid|userid)", plan))
        == 3
    )


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    assert "LessThanOrEqual(fetched_at" in plan_of("forecast_as_of")
    assert "GreaterThanOrEqual(ts,2021-02-01" in plan_of(
        "channel_active_users_projection"
    )
    assert "ReadSchema: struct<score:int>" in plan_of("nps_score")
    assert "channel:string" not in plan_of("monthly_active_users")


@pytest.mark.parametrize("name", ["nps_upsert_changes", "nps_latest_per_id"])
def test_load_and_report_shuffle_target_by_key_once(all_plans_of, name):
    plans = all_plans_of(name)
    assert plans.count("Exchange hashpartitioning(id") == 1 and "Join" not in plans


@pytest.mark.parametrize("name", ["forecast_version_rank", "forecast_revisions"])
def test_bodies_are_scanned_once_with_skewed_location(spark, all_plans_of, name):
    with settings(spark, {"spark.sql.shuffle.partitions": "30"}):
        plans = all_plans_of(name)
    assert (
        "rangepartitioning" in plans and len(re.findall("FileScan.*body#", plans)) == 1
    )


def test_rejected_name_file_bodies_are_nulled_before_shuffle(all_plans_of):
    pre_shuffle_plan = all_plans_of("name_gender_refresh").partition(
        "Exchange hashpartitioning(feed_id"
    )[2]
    assert re.search(
        r"body#\d+ else null AS body", pre_shuffle_plan.partition("FileScan")[0]
    )


def test_month_filter_on_session_facts_prunes_partitions(spark):
    facts = available_queries()["session_facts_build"](spark, data_folder("sf0.001"))
    assert "PartitionFilters: [isnotnull(date_ym" in get_final_plan(
        facts.filter("date_ym = '2021-12'")
    )


def test_top_users_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search("WindowGroupLimit.*Partial", plan_of("top_users_by_month"))


def test_read_documents_parallelizes_small_files(spark):
    documents = read_documents(spark, data_folder("sf0.001"), "name_files")
    assert 4 * documents.rdd.getNumPartitions() > spark.sparkContext.defaultParallelism
