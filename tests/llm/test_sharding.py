"""Even shards with few separated copies."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

from tabml.llm.sharding import assign_shards, propagate


def test_even_shards_that_keep_copies_together(spark):
    draw = random.Random(9)
    texts = [f"text {i}" for i in range(500) for _ in range(draw.choice([1, 1, 2, 4]))] + ["hot é"] * 400 + [None, ""]
    draw.shuffle(texts)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    docs = docs.selectExpr("*", "1 as shard", "2 as place", "3 as id", "4 as `group`")
    got = {r.doc_id: r for r in assign_shards(docs, 7).collect()}
    assert len(got) == len(texts)
    slots, homes = defaultdict(list), defaultdict(set)
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        assert (got[i].size, got[i].text_crc32) == (len(raw) + 16, zlib.crc32(raw))
        slots[got[i].shard].append(got[i].slot)
        homes[text].add(got[i].shard)
    assert set(slots) == set(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    copied = [t for t, n in Counter(texts).items() if n > 1 and t != "hot é"]
    assert sum(len(homes[t]) > 1 for t in copied) <= 0.05 * len(copied)


def test_large_group_and_full_shards(spark):
    draw = random.Random(2)
    # A third of the rows are one text, and all others have a copy.
    texts = ["common"] * 2000 + [f"text {i}" for i in range(2000) for _ in range(2)]
    draw.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    homes, slots = defaultdict(set), defaultdict(list)
    for r in assign_shards(docs, 40).collect():
        homes[texts[r.doc_id]].add(r.shard)
        slots[r.shard].append(r.slot)
    assert all(sorted(slots[s]) == list(range(150)) for s in range(40))
    assert len(homes.pop("common")) == 14
    assert sum(len(h) > 1 for h in homes.values()) < 40


def test_few_rows_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], "doc_id long, text string")
    got = assign_shards(docs, 40).collect()
    assert len(got) == 3 and len({r.shard for r in got}) == 3 and {r.slot for r in got} == {0}
    assert assign_shards(docs.limit(0), 40).count() == 0


def cut_links(pieces):
    members, together = Counter(), 0
    for group, _, n in pieces:
        members[group] += n
        together += n * (n - 1) // 2
    return sum(n * (n - 1) // 2 for n in members.values()) - together


def test_scattered_members_come_together_in_full_shards(spark):
    draw = random.Random(4)
    held = Counter((g, draw.randrange(8)) for g in range(600) for _ in range(2 + g % 3))
    start = [(g, s, n) for (g, s), n in held.items()]
    load = Counter()
    for _, shard, n in start:
        load[shard] += n
    pieces = spark.createDataFrame(start, "group long, shard int, n long")
    # No free places at all: members can only swap.
    got, free = propagate(pieces, [load[s] for s in range(8)], [0] * 8)
    end, after = [tuple(r) for r in got.select("group", "shard", "n").collect()], Counter()
    for _, shard, n in end:
        after[shard] += n
    assert after == load and free == [0] * 8
    assert cut_links(end) < 0.1 * cut_links(start)
    # With places to spare hardly a link stays cut.
    got, free = propagate(pieces, [load[s] + 60 for s in range(8)], [60] * 8)
    assert sum(free) == 480 and min(free) >= 0
    assert cut_links([tuple(r) for r in got.select("group", "shard", "n").collect()]) < 0.02 * cut_links(start)
