"""Quality classifier by attention-based multiple-instance learning.

A document is a bag of passages of which only the bag has a label. Every passage is
encoded, a gated attention network weighs the passages, and the weighted passage
representation is scored. Attention and classifier are trained together."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from starhouse.llm.common import pieces, utf8

PASSAGE_BYTES = 512
TRAINING_ROWS = 4000
ATTENTION_SIZE = 16
HIDDEN_SIZE = 16
EPOCHS = 60
THRESHOLD = 0.7

_byte = np.arange(256)
#: Kinds of bytes whose shares describe a passage.
CLASSES = {
    "lower": (_byte >= 97) & (_byte <= 122),
    "upper": (_byte >= 65) & (_byte <= 90),
    "digit": (_byte >= 48) & (_byte <= 57),
    "space": (_byte == 32) | (_byte == 9),
    "line": (_byte == 10) | (_byte == 13),
    "stop": np.isin(_byte, [*b".,;:"]),
    "mark": np.isin(_byte, [*b"!?"]),
    "quote": np.isin(_byte, [*b"'\"()-"]),
    "symbol": np.isin(_byte, [*b"#$%&*+/<=>@[\\]^_`{|}~"]),
    "wide": _byte >= 128,
}
CLASS_OF = np.zeros(256, np.intp)
for _i, _members in enumerate(CLASSES.values()):
    CLASS_OF[_members] = _i
KINDS = len(CLASSES)
FEATURES = 2 * KINDS + 5


def encode(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of texts stored end to end, and the text of each.

    Texts are cut into passages of about ``PASSAGE_BYTES``; an empty text is one empty
    passage. Features: the share of each kind of byte, the share of changes into each
    kind, mean word length, repeated neighbouring word pairs and the text's length."""
    sizes = np.diff(ends)
    counts = np.maximum(1, np.round(sizes / PASSAGE_BYTES)).astype(np.int64)
    owner = np.repeat(np.arange(len(sizes)), counts)
    inner = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = ends[:-1][owner] + sizes[owner] * inner // counts[owner]
    length = np.diff(np.append(start, ends[-1]))
    kind = CLASS_OF[raw]
    passage = np.repeat(np.arange(len(owner)), length)
    total = len(owner) * KINDS
    shares = np.bincount(passage * KINDS + kind, minlength=total).reshape(-1, KINDS)
    change = np.flatnonzero(np.append(True, kind[1:] != kind[:-1])) if len(kind) else np.zeros(0, np.int64)
    runs = np.bincount(passage[change] * KINDS + kind[change], minlength=total).reshape(-1, KINDS)
    size = np.maximum(length, 1)[:, None]
    words = runs[:, 3] + runs[:, 4] + 1
    # How often a letter pair of the passage repeats: few distinct pairs mark repeated text.
    pair = (raw[:-1].astype(np.int64) * 31 + raw[1:]) % 1024 if len(raw) > 1 else np.zeros(0, np.int64)
    seen = np.zeros(len(owner) * 1024, bool)
    seen[passage[: len(pair)] * 1024 + pair] = True
    distinct = seen.reshape(-1, 1024).sum(axis=1)
    extra = np.stack(
        [
            np.log1p(length / words),
            distinct / np.sqrt(size[:, 0] + 1.0),
            np.log1p(sizes[owner]) / 5,
            np.log1p(length) / 5,
            (length == 0).astype(float),
        ],
        axis=1,
    )
    return np.hstack([shares / size * 4, runs / size * 8, extra]).astype(np.float32), owner


@dataclass
class AttentionModel:
    """Gated attention over passages and a classifier of the weighted representation."""

    mean: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, features: np.ndarray, owner: np.ndarray, bags: int) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        w = self.weights
        x = np.clip((features - self.mean) / self.spread, -8, 8)
        h = np.tanh(x @ w["encode"] + w["encode0"])
        v, u = np.tanh(h @ w["value"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        raw = (v * u) @ w["attend"]
        top = np.full(bags, -np.inf)
        np.maximum.at(top, owner, raw)
        e = np.exp(raw - top[owner])
        a = e / np.bincount(owner, e, bags)[owner]
        z = np.zeros((bags, h.shape[1]))
        np.add.at(z, owner, a[:, None] * h)
        score = 1 / (1 + np.exp(-np.clip(z @ w["score"] + w["score0"], -30, 30)))
        return score, {"x": x, "h": h, "v": v, "u": u, "a": a, "z": z}

    def score(self, features: np.ndarray, owner: np.ndarray, bags: int) -> np.ndarray:
        return self.forward(features, owner, bags)[0]


def train(features: np.ndarray, owner: np.ndarray, labels: np.ndarray, seed: int = 7) -> AttentionModel:
    """Fits the model with Adam on batches of documents. Both labels weigh the same as
    they occur, so scores estimate the chance of label 1."""
    rng = np.random.default_rng(seed)
    mean, spread = features.mean(axis=0), features.std(axis=0) + 1e-3
    shapes = {
        "encode": (features.shape[1], HIDDEN_SIZE), "encode0": (HIDDEN_SIZE,), "value": (HIDDEN_SIZE, ATTENTION_SIZE),
        "gate": (HIDDEN_SIZE, ATTENTION_SIZE), "attend": (ATTENTION_SIZE,), "score": (HIDDEN_SIZE,), "score0": (1,),
    }
    weights = {k: rng.normal(0, 1 / np.sqrt(s[0]), s) * (not k.endswith("0")) for k, s in shapes.items()}
    model = AttentionModel(mean, spread, weights)
    first = np.searchsorted(owner, np.arange(len(labels) + 1))
    moment = {k: (np.zeros(s), np.zeros(s)) for k, s in shapes.items()}
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), 128):
            chosen = order[at : at + 128]
            rows = np.concatenate([np.arange(first[i], first[i + 1]) for i in chosen])
            bag = np.repeat(np.arange(len(chosen)), first[chosen + 1] - first[chosen])
            step += 1
            for k, g in gradients(model, features[rows], bag, labels[chosen]).items():
                m, s = moment[k]
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                weights[k] -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return model


def gradients(model: AttentionModel, features: np.ndarray, owner: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Of the mean cross-entropy over the documents, with a small weight penalty."""
    w = model.weights
    score, s = model.forward(features, owner, len(labels))
    d_out = (score - labels) / len(labels)
    d_z = np.outer(d_out, w["score"])
    per_row = d_z[owner]
    gain = (per_row * s["h"]).sum(axis=1)
    d_raw = s["a"] * (gain - np.bincount(owner, s["a"] * gain, len(labels))[owner])
    d_vu = np.outer(d_raw, w["attend"])
    d_v, d_u = d_vu * s["u"] * (1 - s["v"] ** 2), d_vu * s["v"] * s["u"] * (1 - s["u"])
    d_h = s["a"][:, None] * per_row + d_v @ w["value"].T + d_u @ w["gate"].T
    d_pre = d_h * (1 - s["h"] ** 2)
    found = {
        "encode": s["x"].T @ d_pre, "encode0": d_pre.sum(axis=0), "value": s["h"].T @ d_v, "gate": s["h"].T @ d_u,
        "attend": (s["v"] * s["u"]).T @ d_raw, "score": s["z"].T @ d_out, "score0": d_out.sum(keepdims=True),
    }
    return {k: g + 1e-4 * w[k] for k, g in found.items()}


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> AttentionModel | None:
    """Trains on the labelled documents ``labels`` (doc_id, label), of which at most
    ``rows`` are taken, in an order given by a hash of the id. Passages are encoded on
    the executors and the driver receives their features only, a fifth of the texts'
    size. None if there are no labelled documents."""
    few = (
        labels.where("doc_id is not null and label is not null")
        .groupBy("doc_id").agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    source = docs.select(F.col("doc_id"), F.col("text").cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            features, owner = encode(*utf8(batch.column("text")))
            cells = pa.ListArray.from_arrays(
                pa.array(np.arange(len(owner) + 1, dtype=np.int32) * FEATURES), pa.array(features.ravel())
            )
            take = pa.array(owner)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(take), batch.column("label").take(take), cells], ["doc_id", "label", "features"]
            )

    encoded = source.join(F.broadcast(few), "doc_id").mapInArrow(run, "doc_id long, label int, features array<float>")
    found = encoded.toArrow().sort_by("doc_id")
    if not found.num_rows:
        return None
    ids = found["doc_id"].to_numpy()
    owner = np.cumsum(np.append(False, ids[1:] != ids[:-1]))
    label = found["label"].to_numpy()[np.unique(owner, return_index=True)[1]]
    features = found["features"].combine_chunks().flatten().to_numpy().reshape(-1, FEATURES)
    return train(features.astype(float), owner, label.astype(float))


def scored(docs: DataFrame, model: AttentionModel | None, score_col: str = "quality_score") -> DataFrame:
    """``docs`` with a column ``score_col`` from 0 to 1 from the whole text; a column of
    that name is replaced. Null and empty texts are scored as one empty passage, repeated
    rows alike. Without a model every score is 0.5."""
    docs = docs.drop(score_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            if model is None:
                score = np.full(batch.num_rows, 0.5)
            else:
                features, owner = encode(*utf8(batch.column("text")))
                score = model.score(features, owner, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score, pa.float64())], [*batch.schema.names, score_col])

    schema = StructType([*docs.schema.fields, StructField(score_col, DoubleType())])
    return docs.mapInArrow(run, schema)
