import zlib
from collections import defaultdict

from marquee.llm import sharding


def test_longest_first_is_balanced():
    assert sharding.longest_first([5, 4, 3, 3, 3], 2) == [0, 1, 1, 0, 1]


def test_groups_stay_together_and_shards_are_level(make_docs):
    rows = [(i, f"text {i % 400} " + "x" * (i % 400 % 83)) for i in range(1200)] + [(5000 + i, "hot") for i in range(500)]
    rows += [(9000, None), (9001, ""), (None, "n"), (None, "n"), (7, "again"), (7, "again"), (9002, "ü" * 2000)]
    got = sharding.shard_documents(make_docs(rows), 4).collect()
    assert len(got) == len(rows)
    text = dict(rows)
    shards, slots, loads = defaultdict(set), defaultdict(list), defaultdict(int)
    for r in got:
        slots[r.shard].append(r.slot)
        loads[r.shard] += r["size"]
        if r.doc_id not in (None, 7):
            value = (text[r.doc_id] or "").encode()
            shards[value].add(r.shard)
            assert (r["size"], r.text_crc32) == (len(value) + 1, zlib.crc32(value))
    assert all(len(s) == 1 for s in shards.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(loads.values()) - min(loads.values()) < 200


def test_empty_table(make_docs):
    assert sharding.shard_documents(make_docs([]), 4).count() == 0
