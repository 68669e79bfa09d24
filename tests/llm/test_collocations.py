import random
import re
from collections import Counter, defaultdict

import pytest

from starhouse.llm import collocations
from tests.llm.odd_rows import ODD_TEXTS, sentence

LETTERS = {c: c + 32 for c in range(65, 91)}


def brute_force(rows, least, kept):
    """Counts every phrase of every piece and applies the rules one by one."""
    n, count = Counter(), defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LETTERS)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    count[lang or "und"][tuple(words[i : i + size])] += 1
    out = []
    for lang, f in count.items():
        usual = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {
            p[i:j] for p, a in usual.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and a >= f[p[i:j]]
        }
        scored = []
        for p, a in usual.items():
            if p not in inside:
                cuts = [(1000 * a * n[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
                score, _, l, r = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:kept], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n[lang], -score))
    return sorted(out)


def rows():
    rng = random.Random(5)
    phrases = ["Over the river", "small green house", "naïve  café\twalks", "stone", "light; water"]
    texts = [(t, None) for t in ODD_TEXTS]
    for i in range(60):
        parts = [rng.choice(phrases) if rng.random() < 0.4 else sentence(rng.random(), 3) for _ in range(40)]
        texts.append((rng.choice([" ", ". ", "\n"]).join(parts), rng.choice(["en", "de", None, "und"])))
    return texts + texts[20:25]


@pytest.mark.parametrize("leaves, kept", [(200_000, 2000), (40, 15)])
def test_equals_brute_force(spark, leaves, kept):
    docs = spark.createDataFrame([(t, l, 1, "x") for t, l in rows()], "text string, lang string, path int, total string")
    got = sorted(tuple(r) for r in collocations.collocations(docs, least=12, kept=kept, group_leaves=leaves).collect())
    expected = brute_force(rows(), 12, kept)
    assert len(expected) > 20 and got == expected


def test_no_rows(spark):
    docs = spark.createDataFrame([(None, None), ("", "en")], "text string, lang string")
    assert collocations.collocations(docs).collect() == []
    assert collocations.collocations(docs.limit(0)).collect() == []
