"""Balance, grouping of equal texts and numbering of k-d tree shards."""

import random

import pytest

from tessera.llm.kd_shards import kd_shards

SCHEMA = "doc_id long, text string, lang string, source string, shard int"


@pytest.mark.parametrize("shards", [1, 3, 16])
def test_near_equal_bytes_and_whole_groups(spark, shards):
    rng = random.Random(1)
    texts = ["w" * int(rng.lognormvariate(5, 1)) + str(i) for i in range(6000)]
    texts += ["copy" * 20] * 300 + [None, "", "é"]
    rows = [(i, t, rng.choice(["en", None]), rng.choice("abc"), 1) for i, t in enumerate(texts)]
    got = kd_shards(spark.createDataFrame(rows, SCHEMA), shards=shards).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(rows)))
    size = [0] * shards
    for r in got:
        assert r["size"] == len((texts[r.doc_id] or "").encode()) + 1
        size[r.shard] += r["size"]
    assert max(size) - min(size) <= 0.02 * sum(size) / shards + 2000
    for shard in range(shards):
        mine = sorted(r.slot for r in got if r.shard == shard)
        assert mine == list(range(len(mine)))
    assert len({r.shard for r in got if texts[r.doc_id] == "copy" * 20}) == 1


def test_hot_text_is_spread_and_empty_table(spark):
    rows = [(i, "same text" if i % 3 else f"text {i}", "en", "s", 0) for i in range(3000)]
    got = kd_shards(spark.createDataFrame(rows, SCHEMA), target_bytes=4000)
    counts = [r["count"] for r in got.groupBy("shard").count().collect()]
    assert len(counts) >= 7 and max(counts) < 1.3 * min(counts)
    assert kd_shards(spark.createDataFrame([], SCHEMA), shards=4).count() == 0
