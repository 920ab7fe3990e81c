"""Spark configuration that the jobs are tuned for. It affects performance only, not results."""

from pyspark.sql import SparkSession

SETTINGS = {
    # Joins rely on adaptive query execution to handle any skew left after aggregation and salting.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when every partition of one side fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Shuffle data compresses well and a task may write many files, so keep small stages parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Allow the partitions of small cached batches to be coalesced into fewer tasks.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Loads and micro-batches run many short queries, so minimize planning and codegen overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder that leaves master, memory, shuffle partitions and checkpoint directory to the cluster."""
    return SparkSession.builder.appName("quayline").config(map=SETTINGS)
