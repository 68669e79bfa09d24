import hashlib
import random
from collections import defaultdict

import pytest

from starhouse.llm import conversations


def brute_force(threads):
    """Every node from the full list of its members. ``threads``: id to turns."""
    members = defaultdict(list)
    for conv, turns in sorted(threads.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    below = lambda node: [m for m in members if m[: len(node)] == node]
    children = {n: [m for m in members if len(m) == len(n) + 1 and m[: len(n)] == n] for n in members}
    size = lambda node: len(node[-1][1].encode()) if node else 0
    return sorted(
        (
            convs[0], len(node), members[node[:-1]][0] if node else -1, len(convs), len(children[node]),
            sum(not children[m] for m in below(node)), sum((len(members[m]) - 1) * size(m) for m in below(node)),
            hashlib.sha256(",".join(str(c) for c in convs if len(threads[c]) == len(node)).encode()).hexdigest(),
        )
        for node, convs in members.items()
    )


def made_up_threads(seed, count, longest):
    """Short exchanges made up for the test; many begin alike, and some are equal."""
    rng = random.Random(seed)
    turns = [("user", "hello"), ("bot", "hello"), ("user", "wie geht es?"), ("bot", "çava"), ("user", "")]
    return {i * 3: [rng.choice(turns[: 1 + rng.randrange(5)]) for _ in range(rng.randrange(longest))] for i in range(count)}


def rows_of(spark, threads):
    rows = [(c, d, *t, "x") for c, turns in threads.items() for d, t in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in threads] * 2, "conv_id long")
    return spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, path string"), ids


@pytest.mark.parametrize("count, longest, partitions", [(150, 7, 8), (150, 7, 1), (40, 3, 8), (12, 40, 5), (1, 2, 3), (300, 2, 16)])
def test_equals_brute_force(spark, count, longest, partitions):
    threads = made_up_threads(count + longest, count, longest)
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    got = conversations.prefix_tree(*rows_of(spark, threads)).collect()
    for key, value in before.items():
        spark.conf.set(key, value)
    assert sorted(tuple(-1 if v is None else v for v in r) for r in got) == brute_force(threads)


def test_nulls_repeated_rows_and_no_rows(spark):
    rows = [(1, None, None, "b"), (1, 0, "", None), (1, 0, "", None), (2, 5, "", "b"), (None, 1, "a", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = conversations.prefix_tree(turns).collect()
    threads = {1: [("", "b"), ("", ""), ("", "")], 2: [("", "b")]}
    assert sorted(tuple(-1 if v is None else v for v in r) for r in got) == brute_force(threads)
    assert conversations.prefix_tree(turns.limit(0)).collect() == []
