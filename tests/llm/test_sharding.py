"""Tests for shard assignment against a recursive reference implementation."""

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lpad, octet_length

from ebbline.llm import queries, sharding
from tests.llm.support import EDGE_CASE_TEXTS, make_documents
from tests.support import assert_same_rows, get_physical_plan, read_table_rows


def split_recursively(rows, max_bytes, prefix=""):
    if (
        sum(size for _, _, size in rows) <= max_bytes
        or len({bits for _, bits, _ in rows}) == 1
    ):
        return [
            (doc_id, f"s{prefix}", len(prefix), int(prefix or "0", 2))
            for doc_id, _, _ in rows
        ]
    children = {
        bit: [row for row in rows if row[1][len(prefix)] == bit] for bit in "01"
    }
    return [
        assignment
        for bit, child in children.items()
        for assignment in split_recursively(child, max_bytes, prefix + bit)
    ]


@pytest.mark.parametrize("broadcast_slots", [10_000, 0], ids=["broadcast", "shuffled"])
def test_splits_only_oversized_buckets(
    spark, monkeypatch, tiny_blocks, broadcast_slots
):
    monkeypatch.setattr(sharding, "MAX_BROADCAST_SLOTS", broadcast_slots)
    rng = random.Random(1)
    docs = make_documents(
        spark,
        [(doc_id, "é" * rng.choice([0, 1, 5, 20, 300, 500])) for doc_id in range(300)],
    )
    addresses = docs.select(
        "doc_id", lpad(F.bin(sharding.address("doc_id")), 62, "0"), octet_length("text")
    )
    expected = split_recursively(addresses.collect(), 1000)
    actual = sharding.assign_shards(docs, 1000)
    assert max(depth for _, _, depth, _ in expected) > 11
    assert_same_rows(actual.select("doc_id", "shard", "depth", "prefix"), expected)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(actual)
    )


def test_hot_key_and_oversized_row_use_overflow_shards(spark, tiny_slices, tmp_path):
    rng = random.Random(2)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "x" * 30)] * 20,
        *[(9, "y" * rng.randrange(90)) for _ in range(60)],
    ]
    docs = make_documents(spark, rows).withColumn("Shard", lit("old"))
    stored = sharding.write_shards(
        sharding.assign_shards(docs, 100), str(tmp_path / "shards")
    )
    assert_same_rows(stored.drop(*sharding.SHARD_COLUMNS), docs.drop("Shard"))
    shard_stats = stored.toPandas().groupby("shard").row_bytes.agg(["sum", "count"])
    assert list(shard_stats[shard_stats["sum"] > 100].itertuples(index=False)) == [
        (70_000, 1)
    ]
    assert shard_stats["sum"].median() >= 45
    assert len(list(tmp_path.glob("shards/*/*.parquet"))) == len(shard_stats)


def test_adding_rows_moves_existing_rows_only_to_child_shards(spark):
    def get_assignments(n_rows):
        sharded = sharding.assign_shards(
            spark.range(n_rows), 500, key="id", size=lit(10)
        )
        return dict(sharded.select("id", "shard").collect())

    before = get_assignments(400)
    after = get_assignments(560)
    assert all(after[key].startswith(shard) for key, shard in before.items())
    assert 0 < sum(after[key] != shard for key, shard in before.items()) < len(before)
    assert set(get_assignments(50).values()) == {"s"}


def test_empty_table_produces_no_shards(spark, tmp_path):
    assert (
        sharding.write_shards(
            sharding.assign_shards(make_documents(spark, []), 9), str(tmp_path / "s")
        ).collect()
        == []
    )


def test_query_assigns_every_document_within_shard_size_limit(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(queries, "SHARD_BYTES", 200_000)
    actual = queries.document_shards(spark, data_dir).toPandas()
    sizes = {
        row["doc_id"]: len(row["text"].encode())
        for row in read_table_rows(data_dir, "documents")
    }
    assert sorted(zip(actual.doc_id, actual.row_bytes)) == sorted(sizes.items())
    assert 50_000 < actual.groupby("shard").row_bytes.sum().max() <= 200_000
