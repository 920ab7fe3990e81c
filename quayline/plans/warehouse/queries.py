"""Generic warehouse jobs over the raw datasets in the source directory ``sf_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quayline.plans.warehouse import rules
from quayline.plans.warehouse.replication import upsert_staged
from quayline.sources.datasets import SCHEMAS, read_dataset
from quayline.sources.folders import new_work_folder
from quayline.sources.tables import Table
from quayline.sources.warehouse import Warehouse

LATE_DAY = date(2021, 11, 30)

MONTHLY_REPORT = """
WITH months AS (
    SELECT DISTINCT sessionid, trunc(to_date(ts), 'month') AS month
    FROM raw.session_timestamp WHERE ts IS NOT NULL),
users AS (
    SELECT month, count(DISTINCT userid) AS user_count
    FROM months JOIN raw.user_session_channel USING (sessionid)
    WHERE userid IS NOT NULL GROUP BY month),
scores AS (
    SELECT trunc(to_date(created_at), 'month') AS month, count(*) AS answers,
           count_if(score >= 9) AS promoters, count_if(score <= 6) AS detractors
    FROM mart.nps WHERE created_at IS NOT NULL GROUP BY 1)
SELECT date_format(month, 'yyyy-MM') AS date, coalesce(user_count, 0) AS user_count,
       coalesce(answers, 0) AS answers, coalesce(promoters, 0) AS promoters,
       coalesce(detractors, 0) AS detractors
FROM users FULL JOIN scores USING (month)
"""


def warehouse_sql_by_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize a monthly SQL report over named tables, before and after reloading NPS responses."""
    warehouse = Warehouse(spark, new_work_folder(spark, "warehouse"))
    for name in ("session_timestamp", "user_session_channel"):
        warehouse.table(f"raw.{name}").recreate(read_dataset(spark, sf_dir, name))

    def run_report(run_no: int, nps_dataset: str) -> DataFrame:
        warehouse.table("mart.nps", SCHEMAS["nps"]).replace(
            read_dataset(spark, sf_dir, nps_dataset)
        )
        warehouse.store_query(MONTHLY_REPORT, "mart.monthly_report")
        return (
            warehouse.table("mart.monthly_report")
            .read()
            .select(lit(run_no).alias("run_no"), "*")
        )

    return run_report(1, "nps_warehouse").union(run_report(2, "nps"))


def warehouse_table_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count uniqueness, not-null, foreign key and length violations in the NPS, forecast and name tables."""
    table_names = (
        "nps_warehouse",
        "weather_forecast",
        "forecast_locations",
        "name_gender",
    )
    return rules.check_tables(
        {name: read_dataset(spark, sf_dir, name) for name in table_names},
        [
            rules.UniqueRule("nps_key", "nps_warehouse", ["id"]),
            rules.required("nps_dated", "nps_warehouse", "created_at"),
            rules.UniqueRule(
                "forecast_key", "weather_forecast", ["location_id", "date"]
            ),
            rules.ForeignKeyRule(
                "forecast_location",
                "weather_forecast",
                ["location_id"],
                "forecast_locations",
            ),
            rules.max_width("name_width", "name_gender", "name", 32),
            rules.max_width("gender_width", "name_gender", "gender", 8),
        ],
    )
