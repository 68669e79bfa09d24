import numpy as np

from starhouse.llm import quality
from tests.llm.odd_rows import ODD_TEXTS, documents, sentence


def examples(count, seed):
    """Made-up texts: good prose (label 1), and prose with a passage of junk (label 0)."""
    rng = np.random.default_rng(seed)
    texts, labels = [], []
    for i in range(count):
        parts = [sentence(int(rng.integers(1 << 30)), 60) for _ in range(int(rng.integers(1, 6)))]
        good = i % 3 > 0
        if not good:
            parts[int(rng.integers(len(parts)))] = "WIN!! $$$ CLICK@@ ### " * 18
        texts.append("\n".join(parts))
        labels.append(int(good))
    return texts, labels


def test_held_out_accuracy_and_odd_rows(spark):
    texts, labels = examples(600, 1)
    rows = [(i, y) for i, y in enumerate(labels)] + [(0, labels[0]), (None, 1), (5000, 0), (1, None)]
    model = quality.fit(documents(spark, texts), spark.createDataFrame(rows, "doc_id long, label int"))
    texts, labels = examples(300, 2)
    source = documents(spark, texts + ODD_TEXTS)
    got = quality.scored(source, model).orderBy("doc_id").collect()
    assert quality.scored(source, model).columns == [*source.columns, "quality_score"]
    scores = np.array([r["quality_score"] for r in got])
    assert len(got) == len(texts + ODD_TEXTS) and ((scores >= 0) & (scores <= 1)).all()
    assert np.mean((scores[:300] >= quality.THRESHOLD) == np.array(labels)) > 0.97
    assert scores[300] == scores[301]  # null and empty


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    features, owner, labels = rng.normal(size=(9, quality.FEATURES)), np.array([0, 0, 0, 1, 2, 2, 2, 2, 3]), np.array([0.0, 1, 1, 0])
    model = quality.train(features, owner, labels)
    found = quality.gradients(model, features, owner, labels)

    def loss():
        p = model.score(features, owner, 4)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p)) + 5e-5 * sum((w**2).sum() for w in model.weights.values())

    for name, weight in model.weights.items():
        at = tuple(int(rng.integers(n)) for n in weight.shape)
        before = weight[at]
        weight[at] = before + 1e-5
        high = loss()
        weight[at] = before - 1e-5
        low = loss()
        weight[at] = before
        assert np.isclose((high - low) / 2e-5, found[name][at], atol=1e-6)


def test_no_labels(spark):
    labels = spark.createDataFrame([], "doc_id long, label int")
    assert quality.fit(documents(spark, ["a"]), labels) is None
    assert quality.scored(documents(spark, ["a"]), None).first()["quality_score"] == 0.5


def test_a_column_named_like_the_score(spark):
    docs = spark.createDataFrame([("a", 7)], "text string, quality_score int")
    assert [tuple(r) for r in quality.scored(docs, None).collect()] == [("a", 0.5)]
    assert [tuple(r) for r in quality.scored(docs, None, "other").collect()] == [("a", 7, 0.5)]
