"""Sample a corpus to match target weights over a hierarchy such as domain, language and source.

The token budget is allocated top-down in proportion to the weights. A node's capacity is the number of
tokens its leaves can supply within the allowed epochs. Any excess is redistributed to its siblings, and to
other branches only once all siblings are at capacity. Each leaf then samples its documents epoch by epoch,
in an order determined by the seed and epoch, until its budget is met.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from quayline.llm.corpus import word_count
from quayline.llm.steps import (
    Materializer,
    scratch_tables,
    broadcast_or_salted_join,
    stored,
)

# Narrow down each cutoff by bucketing on the sort key's leading bits, so only the final bucket needs sorting.
_BUCKET_BITS = (8, 16)


@dataclass(frozen=True)
class MixtureLevel:
    """Weights for sibling nodes, keyed by their value in ``column``. Null and unlisted values get ``default``."""

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0


@dataclass(frozen=True)
class MixtureConfig:
    """Mixture settings. ``overrides`` sets individual node weights by path; a weight of 0 excludes the branch.

    The budget is ``tokens`` if given, otherwise ``share`` times the corpus token count.
    """

    levels: Sequence[MixtureLevel]
    overrides: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    max_epochs: float = 1.0
    share: float = 1.0
    tokens: int | None = None
    seed: int = 0

    def __post_init__(self):
        weights = chain(
            self.overrides.values(),
            *([level.default, *level.weights.values()] for level in self.levels)
        )
        if (
            not self.levels
            or min(*weights, self.max_epochs, self.share, self.tokens or 0) < 0
        ):
            raise ValueError(
                "a recipe needs a level, and none of its numbers may be negative"
            )

    def path(self) -> Column:
        return array(
            *[col(level.column).cast("string") for level in self.levels]
        ).alias("path")

    def weight(self, depth: int) -> Column:
        """Return the weight of the node at ``depth`` along ``path``."""
        level = self.levels[depth - 1]
        weight = when(lit(False), 0.0)
        for path, value in self.overrides.items():
            if len(path) == depth:
                weight = weight.when(
                    F.slice("path", 1, depth) == lit(list(path)), float(value)
                )
        for name, value in level.weights.items():
            weight = weight.when(col("path")[depth - 1] == name, float(value))
        return weight.otherwise(float(level.default))


def plan_budgets(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Return one row per leaf with its ``path``, ``n_docs``, available tokens (``supply``) and ``budget``."""
    return _allocate_budgets(
        stored(_aggregate_leaves(_sizes(docs, config, token_count)), "leaves"), config
    )


def mix(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Return each row once per epoch it is sampled in, adding ``epoch``, ``epoch_order`` and ``n_tokens``.

    ``token_count`` defaults to the word count; null and negative values count as 0. Texts are never
    truncated, so a leaf's last document may exceed its budget. Zero-token rows use no budget and are
    included if they sort before the cutoff. Null level values form a regular node. Rows in a leaf with
    the same ``doc_id``, including null, share a sort key and are sampled together.
    """
    with scratch_tables(docs, "mixing") as materialize:
        doc_sizes = materialize(_sizes(docs, config, token_count))
        budgets = _allocate_budgets(
            materialize(_aggregate_leaves(doc_sizes)), config
        ).filter("budget > 0")
        plan = materialize(
            budgets.selectExpr(
                "path",
                "n_docs",
                "budget DIV supply AS epochs",
                "budget % supply AS rest",
            )
        )
        plan = stored(
            plan.join(
                _find_partial_epoch_cutoffs(doc_sizes, plan, config, materialize),
                "path",
                "left",
            ),
            "mixture",
        )

    source_df = docs.withColumn("n_tokens", _token_count(token_count))
    row = struct("*").dropFields("epoch", "epoch_order").alias("row")
    joined_df = _join_leaves(source_df.select(row, "doc_id", config.path()), plan)
    return (
        joined_df.withColumn("epoch", explode(sequence(lit(0), col("epochs"))))
        .withColumn("epoch_order", _epoch_sort_key(config, "epoch"))
        .filter("epoch < epochs OR epoch_order <= prefix_end")
        .select("row.*", col("epoch").cast("int"), "epoch_order")
    )


def _allocate_budgets(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    depths = range(1, len(config.levels) + 1)
    is_included = least(lit(1.0), *map(config.weight, depths)) > 0
    capacity = when(is_included, floor(col("supply") * config.max_epochs)).otherwise(0)
    leaves = leaves.withColumn("capacity", capacity)
    total_budget = (
        F.sum("supply") * config.share if config.tokens is None else lit(config.tokens)
    )

    def group_at_depth(depth: int):
        return leaves.groupBy(F.slice("path", 1, depth).alias("path"))

    # Water-filling: siblings saturate in order of capacity / weight. For each prefix assumed saturated, split
    # the remaining budget among the others by weight; the largest share per unit weight is the correct one.
    sibling_window = Window.partitionBy("parent")
    fill_window = sibling_window.orderBy(col("capacity") / col("weight"), "path")
    allocated = coalesce(
        F.sum("capacity").over(fill_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0),
    )
    remaining_weight = F.sum("weight").over(
        fill_window.rowsBetween(0, Window.unboundedFollowing)
    )

    nodes = group_at_depth(0).agg(total_budget.alias("budget"))
    for depth in depths:
        children = (
            group_at_depth(depth)
            .agg(F.sum("capacity").alias("capacity"))
            .filter("capacity > 0")
        )
        nodes = (
            children.withColumns(
                {
                    "parent": F.slice("path", 1, depth - 1),
                    "weight": config.weight(depth),
                }
            )
            .join(nodes.toDF("parent", "available"), "parent")
            .withColumn("share", (col("available") - allocated) / remaining_weight)
            .select(
                "path",
                least(
                    "capacity", F.max("share").over(sibling_window) * col("weight")
                ).alias("budget"),
            )
        )
    leaf_budgets = leaves.join(nodes, "path", "left")
    return leaf_budgets.selectExpr(
        "path",
        "n_docs",
        "supply",
        "CAST(round(coalesce(budget, 0)) AS BIGINT) AS budget",
    )


def _find_partial_epoch_cutoffs(
    doc_sizes: DataFrame,
    plan: DataFrame,
    config: MixtureConfig,
    materialize: Materializer,
) -> DataFrame:
    """Return, per leaf, the sort key at which its final partial epoch meets the remaining budget (``rest``)."""

    def join_with_sort_key(leaves: DataFrame) -> DataFrame:
        return _join_leaves(doc_sizes, leaves).withColumn(
            "place", _epoch_sort_key(config, "epochs")
        )

    candidates = join_with_sort_key(
        plan.filter("rest > 0").selectExpr(
            "path", "n_docs", "epochs", "rest AS missing"
        )
    )
    for bits in _BUCKET_BITS:
        bucket = shiftright("place", 64 - bits)
        by_bucket = candidates.groupBy(
            "path", "n_docs", "epochs", "missing", bucket.alias("stretch")
        )
        preceding_tokens = F.sum("tokens").over(
            Window.partitionBy("path").orderBy("stretch")
        ) - col("tokens")
        cutoff_buckets = (
            by_bucket.agg(F.sum("n_tokens").alias("tokens"))
            .withColumn("missing", col("missing") - preceding_tokens)
            .filter("missing BETWEEN 1 AND tokens")
        )
        candidates = join_with_sort_key(materialize(cutoff_buckets)).filter(
            bucket == col("stretch")
        )
    return (
        candidates.withColumn(
            "reached",
            F.sum("n_tokens").over(Window.partitionBy("path").orderBy("place")),
        )
        .filter("reached >= missing")
        .groupBy("path")
        .agg(F.min("place").alias("prefix_end"))
    )


def _sizes(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None
) -> DataFrame:
    return docs.select(
        "doc_id", config.path(), _token_count(token_count).alias("n_tokens")
    )


def _aggregate_leaves(doc_sizes: DataFrame) -> DataFrame:
    return doc_sizes.groupBy("path").agg(
        count("*").alias("n_docs"), F.sum("n_tokens").alias("supply")
    )


def _token_count(token_count: Column | None) -> Column:
    return (
        word_count()
        if token_count is None
        else greatest(token_count.cast("bigint"), lit(0))
    )


def _epoch_sort_key(config: MixtureConfig, epoch_col: str) -> Column:
    return xxhash64(
        *[
            value.cast("bigint")
            for value in (lit(config.seed), col(epoch_col), col("doc_id"))
        ]
    )


def _join_leaves(df: DataFrame, leaves: DataFrame) -> DataFrame:
    row_bytes = octet_length(array_join("path", "")) + 128
    return broadcast_or_salted_join(
        df, leaves, "path", "n_docs", col("doc_id"), row_bytes
    )
