"""Data quality checks for table constraints that Parquet does not enforce.

Row-level rules on the same table share a single scan. Key-based rules pre-aggregate row counts per
key, so hot keys don't skew the shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    length,
    lit,
    struct,
)


@dataclass(frozen=True)
class RowRule:
    name: str
    table: str
    is_broken: Column


@dataclass(frozen=True)
class UniqueRule:
    """Uniqueness constraint. All rows with a duplicate key fail, and nulls compare as equal."""

    name: str
    table: str
    columns: Sequence[str]

    def judged_keys(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        return _count_rows_per_key(tables[self.table], self.columns).withColumn(
            "is_bad", col("rows") > 1
        )


@dataclass(frozen=True)
class ForeignKeyRule:
    """Keys must exist in ``parent``, by default in columns of the same names. Keys with a null pass."""

    name: str
    table: str
    columns: Sequence[str]
    parent: str
    parent_columns: Sequence[str] = ()

    def judged_keys(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        child_counts = _count_rows_per_key(tables[self.table], self.columns)
        parent_counts = _count_rows_per_key(
            tables[self.parent], self.parent_columns or self.columns
        )
        keys = child_counts.columns[:-1]
        is_orphan = " AND ".join(
            ["parents IS NULL", *[f"{key} IS NOT NULL" for key in keys]]
        )
        return child_counts.join(
            parent_counts.toDF(*keys, "parents"), keys, "left"
        ).withColumn("is_bad", expr(is_orphan))


Rule = RowRule | UniqueRule | ForeignKeyRule


def required(name: str, table: str, column: str) -> RowRule:
    return RowRule(name, table, isnull(column))


def max_width(name: str, table: str, column: str, width: int) -> RowRule:
    """Require at most ``width`` code points, including leading and trailing spaces. Nulls pass."""
    return RowRule(name, table, length(column) > width)


def rule_from_settings(kind: str, **settings) -> Rule:
    """Build a rule of the given ``kind`` from a config entry, passing its other fields as arguments."""
    rule_factories = {
        "unique": UniqueRule,
        "reference": ForeignKeyRule,
        "required": required,
        "max_width": max_width,
    }
    return rule_factories[kind](**settings)


def check_tables(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Return checked and failed row counts per rule, even for empty tables. Tables are not modified."""
    if not rules or len({rule.name for rule in rules}) < len(rules):
        raise ValueError("need at least one rule, and a different name for each")
    row_aggs_by_table: dict[str, list[Column]] = {}
    reports = []
    for rule in rules:
        if isinstance(rule, RowRule):
            row_aggs_by_table.setdefault(rule.table, []).append(
                _build_rule_result(rule, count("*"), count_if(rule.is_broken))
            )
        else:
            result_struct = _build_rule_result(
                rule, F.sum("rows"), expr("sum(IF(is_bad, rows, 0))")
            )
            reports.append(rule.judged_keys(tables).agg(array(result_struct)))
    reports += [
        tables[table].agg(array(*aggs)) for table, aggs in row_aggs_by_table.items()
    ]
    results = (
        reduce(DataFrame.union, reports).toDF("outcomes").select(inline("outcomes"))
    )
    return results.withColumn("passed", col("bad_rows") == 0)


def _count_rows_per_key(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        df.groupBy(*columns)
        .count()
        .toDF(*[f"key{i}" for i in range(len(columns))], "rows")
    )


def _build_rule_result(
    rule: Rule, checked_count: Column, failed_count: Column
) -> Column:
    return struct(
        lit(rule.name).alias("rule"),
        lit(rule.table).alias("table_name"),
        coalesce(checked_count, lit(0)).alias("checked_rows"),
        coalesce(failed_count, lit(0)).alias("bad_rows"),
    )
