import re

from starhouse.llm import passages
from tests.llm.odd_rows import ODD_TEXTS, documents, sentence


def brute_force(rows):
    """(id, words, removed, kept) from a list of all windows seen so far."""
    seen, out = set(), []
    for doc_id, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone |= set(range(i, i + 20))
            seen.add(window)
        out.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def test_equals_brute_force(spark):
    shared, long, other = sentence(2, 45), sentence(3, 400), sentence(8, 60)
    words = long.split()
    texts = [
        *ODD_TEXTS, f"{sentence(4, 50)} {shared}  {sentence(5, 60)}", shared, f"start {shared}\nend", long, long,
        " ".join(words[:150] + ["changed"] + words[151:]), " ".join(words[200:]), " ".join(words[:260]),
        "x " * 90, "x " * 20, "a b c " * 40, "b c " * 30 + shared, shared + "\t" + shared, " ".join(shared.split()[:19]),
        " ".join(shared.split()[:20]), f"{other} {shared} {other} {other}", " ".join(words[100:130] + words[10:60] + words[300:340]),
        *(sentence(i, 25) for i in range(30, 40)), *(sentence(i, 25) + " " + other[:150] for i in range(30, 40)),
    ]
    got = sorted(tuple(r) for r in passages.without_later_copies(documents(spark, texts)).collect())
    assert got == brute_force(enumerate(texts))


def test_one_of_repeated_rows_stays(spark):
    text = sentence(1, 30)
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, None)], "doc_id long, text string")
    got = passages.without_later_copies(docs).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in got) == [(0, 0), (1, 30), (1, 30), (2, 0)]


def test_no_rows(spark):
    assert passages.without_later_copies(documents(spark, ["a"]).limit(0)).collect() == []
