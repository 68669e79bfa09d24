import numpy as np
import pytest
import xxhash

from starhouse.llm import simhash
from starhouse.llm.common import components
from tests.llm.odd_rows import ODD_TEXTS, documents, sentence


def fingerprint(text, words=3):
    found = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    runs = [" ".join(found[i : i + words]) for i in range(max(1, len(found) - words + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(marks, max_bits):
    """Least id reachable from each document, by comparing all pairs."""
    root = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for i in marks:
            for j in marks:
                if (marks[i] ^ marks[j]).bit_count() <= max_bits and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_equals_all_pairs_comparison(spark):
    base = sentence(7, 300)
    texts = [*ODD_TEXTS, base, base + " the", base.replace("river", "stone", 1), base.upper(), *(sentence(i, 40) for i in range(20))]
    got = simhash.near_duplicates(documents(spark, texts), max_bits=3).collect()
    marks = {i: fingerprint(t) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in got} == marks
    assert {r["doc_id"]: r["component_id"] for r in got} == groups(marks, 3)


def test_no_rows(spark):
    assert simhash.near_duplicates(documents(spark, ["a"]).limit(0)).collect() == []


def test_hot_bucket_is_dealt_into_parts_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_ROWS", 4)
    rng = np.random.default_rng(3)
    centre = 0x0123456789ABCDEF
    values = {centre}
    while len(values) < 60:  # a chain: each value is one or two bits from an earlier one
        old = list(values)[int(rng.integers(len(values)))]
        values.add(old ^ (1 << int(rng.integers(30))) ^ (1 << int(rng.integers(30))))
    values |= {int(v) for v in rng.integers(0, 1 << 62, 30)}
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    roots = {r["node"]: r["root"] for r in components(simhash.linked_fingerprints(prints, 3)).collect()}
    expected = groups({v: v for v in values}, 3)
    for a in values:
        for b in values:
            assert (expected[a] == expected[b]) == (roots.get(a, a) == roots.get(b, b))


@pytest.mark.parametrize("edges", [[(i, i + 1) for i in range(12)], [(9, i) for i in range(9)] + [(20, 21)], []])
def test_components(spark, edges):
    got = components(spark.createDataFrame(edges, "a long, b long")).collect()
    root = {i: i for e in edges for i in e}
    for _ in edges:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    assert {r["node"]: r["root"] for r in got} == root
