import re

from starhouse.llm import decontaminate
from tests.llm.odd_rows import ODD_TEXTS, documents, sentence

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(texts, items, window=13):
    out = []
    for text in texts:
        found, hit, met = words(text), set(), set()
        for number, item in items:
            parts = words(item)
            size = min(window, len(parts))
            for i in range(len(parts) - size + 1 if size else 0):
                for j in range(len(found) - size + 1):
                    if found[j : j + size] == parts[i : i + size]:
                        hit |= set(range(j, j + size))
                        met.add(str(number))
        out.append((len(found), len(hit), sorted(met), len(hit) > 0 and 20 * len(hit) >= len(found)))
    return out


ITEMS = [(5, sentence(50, 40)), (12, "Lonely"), (3, "Two, words!"), (4, None), (7, ""), (9, sentence(51, 13)), (9, sentence(52, 20)), (8, "-- !")]
TEXTS = [
    *ODD_TEXTS, f"{sentence(60, 10)} {ITEMS[0][1].upper()} end", ITEMS[0][1][10:90], f"so lonely. two words", "two",
    f"{sentence(61, 400)}, {ITEMS[5][1]}. {sentence(62, 30)}", ITEMS[6][1].replace(" ", " - "), "lonelyÉ alonely",
]


def check(spark):
    bench = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = sorted(decontaminate.contamination(documents(spark, TEXTS), bench).collect())
    assert [(r["n_words"], r["n_hit"], sorted(r["items"]), r["contaminated"]) for r in got] == brute_force(TEXTS, ITEMS)


def test_equals_brute_force(spark):
    check(spark)


def test_many_blocks_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 60)
    check(spark)


def test_empty_tables(spark):
    bench = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert decontaminate.contamination(documents(spark, TEXTS).limit(0), bench).collect() == []
    assert all(r["n_hit"] == 0 for r in decontaminate.contamination(documents(spark, TEXTS), bench.limit(0)).collect())


def test_longest_match_and_its_place():
    import numpy as np

    search = decontaminate.SuffixSearch(decontaminate.read_benchmark([(1, "one two three four five")], 5))
    text = b"zero one two three nine one two"
    found = search.find(decontaminate.split_words(np.frombuffer(text, np.uint8), np.array([0, len(text)])))
    assert (found.longest.tolist(), found.place.tolist(), found.position.tolist()) == ([3], [1], [])
