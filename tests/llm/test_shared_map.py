"""Runs of the sharding that share one slot map."""

import random

from pagesync.llm import sharding


def test_a_shared_map_grows_and_shrinks(spark, table, tmp_path):
    pick = random.Random(6)
    docs = table([(i, "x" * pick.randint(0, 300)) for i in range(4000)], "doc_id long, text string")
    path, before = str(tmp_path / "map"), None
    for version, shards in enumerate([16, 17, 8], 1):
        placed = {r.doc_id: r for r in sharding.assign_shards(docs, shards, map_path=path).collect()}
        sizes, places = [0] * shards, [[] for _ in range(shards)]
        for r in placed.values():
            sizes[r.shard] += r.size
            places[r.shard].append(r.slot)
        assert len(placed) == 4000 and max(sizes) - min(sizes) < 0.01 * sum(sizes)
        assert all(sorted(p) == list(range(len(p))) for p in places)
        newest = sharding.read_map(spark, path)
        assert newest == sharding.read_map(spark, path, version) and set(newest) == set(range(shards))
        if before is not None:  # most records whose shard is still there stay in it
            left = [i for i, r in before.items() if r.shard < shards]
            assert sum(placed[i].shard == before[i].shard for i in left) > 0.8 * len(left)
        before = placed
