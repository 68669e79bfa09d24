import zlib
from collections import defaultdict

import pytest

from starhouse.llm import sharding
from tests.llm.odd_rows import ODD_TEXTS, documents, sentence


@pytest.mark.parametrize("copies", [3, 200])
def test_even_shards_that_hold_copies_together(spark, copies):
    texts = [*ODD_TEXTS, *(sentence(i, 20) for i in range(150)), *(sentence(i // 3, 21) for i in range(90)), *(["same again"] * copies)]
    rows = sharding.balanced_shards(documents(spark, texts), shards=7).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    slots, homes = defaultdict(list), defaultdict(set)
    for r in rows:
        text = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 16, zlib.crc32(text))
        slots[r["shard"]].append(r["slot"])
        homes[text].add(r["shard"])
    assert sorted(slots) == list(range(7))
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    triples = [homes[sentence(i, 21).encode()] for i in range(30)]
    assert sum(len(h) == 1 for h in triples) >= 24


def test_no_rows_and_fewer_rows_than_shards(spark):
    assert sharding.balanced_shards(documents(spark, ["a"]).limit(0), 4).collect() == []
    rows = sharding.balanced_shards(documents(spark, ["a", "a", None]), 40).collect()
    assert len({r["shard"] for r in rows}) == 3
