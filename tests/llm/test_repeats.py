from collections import Counter

from starhouse.llm import repeats
from tests.llm.odd_rows import ODD_TEXTS, documents, sentence


def brute_force(texts, length):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + length] for b in raw for i in range(len(b) - length + 1))
    out = []
    for b in raw:
        gone = [False] * len(b)
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(b), sum(gone), spans, bytes(x for x, g in zip(b, gone) if not g)))
    return out


def test_equals_brute_force(spark):
    shared, long = sentence(2, 90), sentence(3, 400)
    edited = long[:700] + "!" + long[701:]
    texts = [
        *ODD_TEXTS, shared, f"start {shared} end", f"{sentence(4, 50)} {shared}{sentence(5, 60)}", long, edited, long[300:],
        "ab" * 450, "x" * 401, "x" * 400, shared[:399], long.encode()[:399].decode("utf-8", "ignore"), sentence(6, 30) + long[100:620],
    ]
    got = sorted(repeats.without_repeats(documents(spark, texts)).collect())
    assert [(r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got] == brute_force(texts, repeats.LENGTH)


def test_no_rows(spark):
    assert repeats.without_repeats(documents(spark, ["a"]).limit(0)).collect() == []
