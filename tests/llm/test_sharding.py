import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc

from quayline.llm import queries, sharding
from tests.llm.support import assert_no_python_udfs, documents, with_extra_columns
from tests.support import to_multiset


def assert_shards_balanced_and_contiguous(rows, num_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("size", [1, 2, 5, 16, 17, 10_001])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = sharding.Permutation(size, seed=3)
    permuted = spark.range(size).withColumn("to", permutation.forward(col("id")))
    rows = permuted.withColumn("back", permutation.backward(col("to"))).collect()
    assert sorted(row.to for row in rows) == list(range(size))
    assert all(row.back == row.id for row in rows)


def test_permutation_supports_a_trillion_rows(spark):
    size = 10**12 + 1
    permutation = sharding.Permutation(size, seed=0)
    permuted = spark.range(size - 50, size).withColumn(
        "to", permutation.forward(col("id"))
    )
    rows = permuted.withColumn("back", permutation.backward(col("to"))).collect()
    assert all(0 <= row.to < size and row.back == row.id for row in rows)


def test_permutation_is_uncorrelated_across_positions_and_seeds(spark):
    columns = [sharding.Permutation(5000, seed).forward(col("id")) for seed in (0, 1)]
    first, second = np.array(spark.range(5000).select(*columns).collect()).T
    for a, b in [(first, np.arange(5000)), (first[1:], first[:-1]), (first, second)]:
        assert abs(np.corrcoef(a, b)[0, 1]) < 0.05


def test_query_assigns_every_document_to_a_shard(spark, corpus, texts):
    result = queries.shuffled_shards(spark, corpus)
    rows = result.collect()
    assert_no_python_udfs(result)
    assert_shards_balanced_and_contiguous(rows, 40)
    assert to_multiset(
        (row.doc_id, row.size, row.text_crc32, row.row_number) for row in rows
    ) == to_multiset(
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), row_number)
        for row_number, (doc_id, text) in enumerate(texts.items())
    )


def test_shard_assignment_is_invertible_and_independent_of_input_order(spark):
    docs = documents(spark, [(2**62 + 3 * index, "text") for index in range(300)])
    sharded = sharding.assign_shards(docs, 7, seed=5)
    assert to_multiset(sharded) == to_multiset(
        sharding.assign_shards(docs.orderBy(desc("doc_id")), 7, seed=5)
    )
    computed_row_number = sharding.row_number_at(
        col("shard"), col("slot"), rows=300, shards=7, seed=5
    )
    assert sharded.filter(computed_row_number != col("row_number")).isEmpty()


def test_handles_null_ids_duplicates_column_collisions_and_empty_input(spark):
    rows = [
        (None, "a"),
        (None, None),
        (-(2**63), "b"),
        *[(4, "same")] * 9,
        (4, "other"),
    ]
    sharded = sharding.assign_shards(
        with_extra_columns(documents(spark, rows), "Shard", "slot", "part"), 3
    )
    assert sharded.columns == [
        "doc_id",
        "text",
        "part",
        "a.b",
        "row_number",
        "slot",
        "shard",
    ]
    assert to_multiset(sharded.select("doc_id", "text")) == to_multiset(rows)
    assert_shards_balanced_and_contiguous(sharded.collect(), 3)
    assert sharding.assign_shards(documents(spark, []), 3).collect() == []


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    sharded = sharding.assign_shards(
        documents(spark, [(n, str(n)) for n in range(100)]), 3
    )
    sharding.write_shards(sharded, str(tmp_path / "shards"), rows_per_file=10)
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "shards")).select(sharded.columns)
    ) == to_multiset(sharded)
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        slots = pq.read_table(file)["slot"].to_pylist()
        assert slots == sorted(slots) and len(slots) <= 10
