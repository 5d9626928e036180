"""The two-pass shuffle into shards."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from meterline.llm.sharding import fisher_yates, write_shuffled_shards
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    Doc,
    collect_multiset,
    collect_docs,
    documents,
)


def test_fisher_yates_permutations_are_uniform():
    rng = np.random.default_rng(1)
    permutation_counts = Counter(tuple(fisher_yates(4, rng)) for _ in range(24_000))
    assert len(permutation_counts) == 24
    assert all(abs(count - 1_000) < 130 for count in permutation_counts.values())


@pytest.mark.parametrize("count", [0, 3, 500])
def test_rows_are_written_once_to_balanced_shards_with_contiguous_slots(
    spark, tmp_path, count
):
    docs = [*EDGE_CASE_DOCS, *(Doc(100 + i, "the same text") for i in range(500))][
        :count
    ]
    stale_df = documents(spark, docs).withColumns(
        {"shard": lit("old"), "SLOT": lit("old")}
    )
    sharded_df = write_shuffled_shards(
        stale_df, tmp_path / "shards", 7, bucket_bytes=50_000
    )
    assert collect_docs(sharded_df.drop("shard", "slot")) == Counter(docs)
    sizes = [count // 7 + (shard < count % 7) for shard in range(7)]
    assert collect_multiset(sharded_df, "shard", "slot") == Counter(
        (shard, slot) for shard in range(7) for slot in range(sizes[shard])
    )
    for file in tmp_path.rglob("*.parquet"):
        assert np.all(np.diff(pq.ParquetFile(file).read(["slot"])["slot"]) == 1)


def test_duplicate_rows_get_same_shards_and_slots_without_broadcasts(
    spark, tmp_path, request
):
    docs_df = documents(
        spark, [Doc(i % 70 if i % 3 else None, "text") for i in range(120)]
    )
    broadcast_rows = collect_multiset(
        write_shuffled_shards(docs_df, tmp_path / "broadcast", 4)
    )
    request.getfixturevalue("without_broadcasts")
    assert (
        collect_multiset(write_shuffled_shards(docs_df, tmp_path / "salted", 4))
        == broadcast_rows
    )


def test_order_is_random_and_depends_only_on_seed_even_with_many_duplicates(
    spark, tmp_path
):
    docs = [*(Doc(i, "text") for i in range(1, 2_001)), *[Doc(0, "repeated")] * 1_000]

    def get_shuffled_ids(dir_name, num_partitions, seed):
        sharded_df = write_shuffled_shards(
            documents(spark, docs, num_partitions), tmp_path / dir_name, 6, seed
        )
        return np.array(
            [
                doc_id
                for _, _, doc_id in sorted(
                    collect_multiset(sharded_df, "shard", "slot", "doc_id")
                )
            ]
        )

    baseline_ids = get_shuffled_ids("first", 1, seed=0)
    assert np.array_equal(baseline_ids, get_shuffled_ids("again", 5, seed=0))
    assert not np.array_equal(baseline_ids, get_shuffled_ids("other", 5, seed=-1))
    assert all(120 < (shard == 0).sum() < 215 for shard in np.split(baseline_ids, 6))
    ids = baseline_ids[baseline_ids > 0]
    assert (
        abs(np.corrcoef(ids, np.arange(2_000))[0, 1]) < 0.08
        and abs(np.corrcoef(ids[1:], ids[:-1])[0, 1]) < 0.08
    )
