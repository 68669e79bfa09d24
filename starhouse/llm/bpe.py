"""Byte-level BPE encoding by speculation, and decoding.

A word is first cut greedily into the longest tokens that fit. Such a cut is the exact
BPE result if and only if every pair of neighbouring tokens is compatible: no merge
across their border would have happened before the two tokens were complete. The pairs
of many words are tested together as arrays; only words with an incompatible pair are
merged step by step."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm.common import pieces

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CACHE_WORDS = 150_000
PIECE_BYTES = 1 << 20
CACHED_LENGTH = 64
NEVER = np.int64(1) << np.int64(40)


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files: itself if
    printable, else the next free one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairCodec:
    """Encoder and decoder of one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        spell = lambda token: bytes(letters[c] for c in token)
        vocabulary = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token = {spell(t): i for t, i in vocabulary.items() if t not in self.special}
        size = max([*vocabulary.values(), *self.special.values()]) + 1
        self.spelled = [b""] * size
        for text, number in self.token.items():
            self.spelled[number] = text
        for text, number in self.special.items():
            self.spelled[number] = text.encode()
        self.reach: dict[bytes, int] = {}  # the longest token by its first two bytes
        for text in self.token:
            self.reach[text[:2]] = max(len(text), self.reach.get(text[:2], 0))
        # Of every token: the merge that makes it and its two parts; of a byte, none.
        self.rank = np.full(size, -1, np.int64)
        self.left, self.right = np.full(size, -1, np.int64), np.full(size, -1, np.int64)
        merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            first, second, whole = vocabulary[a], vocabulary[b], vocabulary[a + b]
            merges[first, second] = rank, whole
            if self.rank[whole] < 0:
                self.rank[whole], self.left[whole], self.right[whole] = rank, first, second
        keys = np.array([(a << 32) | b for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.pair_keys = keys[order]
        self.pair_ranks, self.pair_wholes = np.array(list(merges.values()), np.int64)[order].T.copy()
        self.byte_token = np.array([self.token[bytes([b])] for b in range(256)])
        names = [regex.escape(t) for t in sorted(self.special, key=len, reverse=True)]
        self.specials = regex.compile("(" + "|".join(names) + ")") if names else None
        self.cache: dict[str, bytes] = {}  # tokens of words as 32-bit numbers

    def look_up(self, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each token pair in the merge table and its rank, ``NEVER`` if none."""
        keys = (first << 32) | second
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return at, np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)

    def compatible(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether BPE leaves each pair of neighbouring tokens apart.

        At any time the border touches one token of the right edge of ``first``'s merge
        tree and one of the left edge of ``second``'s. Walking both edges down from the
        whole tokens visits these states backwards in time; a merge of the two touching
        tokens that comes before either grows would have crossed the border."""
        good = np.ones(len(first), bool)
        rows, a, b = np.arange(len(first)), first.copy(), second.copy()
        grow_a, grow_b = np.full(len(a), NEVER), np.full(len(b), NEVER)
        while len(rows):
            _, merged = self.look_up(a, b)
            # Equal merges run from the left: one inside ``first`` precedes the border's, one inside ``second`` follows it.
            crossed = (merged < grow_a) & (merged <= grow_b) & (merged < NEVER)
            good[rows[crossed]] = False
            undo_a = self.rank[a] >= self.rank[b]
            more = ~crossed & (np.maximum(self.rank[a], self.rank[b]) >= 0)
            rows, a, b, grow_a, grow_b, undo_a = (x[more] for x in (rows, a, b, grow_a, grow_b, undo_a))
            grow_a, grow_b = np.where(undo_a, self.rank[a], grow_a), np.where(undo_a, grow_b, self.rank[b])
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return good

    def greedy(self, word: bytes) -> list[int]:
        """The longest token that fits, again and again."""
        out, at, token, reach = [], 0, self.token, self.reach
        while at < len(word):
            stop = min(len(word), at + reach.get(word[at : at + 2], 1))
            while (number := token.get(word[at:stop])) is None:
                stop -= 1
            out.append(number)
            at = stop
        return out

    def exact(self, words: list[bytes]) -> list[list[int]]:
        """BPE by its definition, on many words at once: in every round, each word merges
        its pair of the lowest rank wherever it occurs, leftmost first."""
        tokens = self.byte_token[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(tokens):
            at, ranks = self.look_up(tokens[:-1], tokens[1:])
            ranks[owner[:-1] != owner[1:]] = NEVER
            ranks = np.append(ranks, NEVER)
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(first, len(owner)))
            best = np.repeat(np.minimum.reduceat(ranks, first), sizes)
            over = best == NEVER
            done.append((owner[over], tokens[over]))
            chosen = (ranks == best) & ~over
            # In a run of equal letters, every other pair merges.
            index = np.arange(len(chosen))
            run_start = np.maximum.accumulate(np.where(chosen & ~np.append(False, chosen[:-1]), index, 0))
            chosen &= (index - run_start) % 2 == 0
            where = np.flatnonzero(chosen)
            tokens[where] = self.pair_wholes[at[where]]
            keep = ~over
            keep[where + 1] = False
            tokens, owner = tokens[keep], owner[keep]
        owner = np.concatenate([o for o, _ in done])
        order = np.argsort(owner, kind="stable")
        tokens = np.concatenate([t for _, t in done])[order].tolist()
        ends = np.cumsum(np.bincount(owner, minlength=len(words))).tolist()
        return [tokens[a:b] for a, b in zip([0, *ends], ends)]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Tokens of each word as little-endian 32-bit numbers."""
        spelled = [w.encode() for w in words]
        guess = [self.greedy(w) for w in spelled]
        sizes = np.array([len(g) for g in guess])
        tokens = np.fromiter((t for g in guess for t in g), np.int64, sizes.sum())
        owner = np.repeat(np.arange(len(guess)), sizes)
        inner = np.flatnonzero(owner[:-1] == owner[1:])
        failed = np.unique(owner[inner[~self.compatible(tokens[inner], tokens[inner + 1])]])
        failed = failed.tolist()
        for i, tokens in zip(failed, self.exact([spelled[i] for i in failed]) if failed else []):
            guess[i] = tokens
        return [np.array(g, "<u4").tobytes() for g in guess]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token numbers of each text. The strings of special tokens become those tokens."""
        split = []
        for text in texts:
            if self.specials is not None and any(s in text for s in self.special):
                parts = self.specials.split(text)
                split.append([w for i, p in enumerate(parts) for w in ([p] if i % 2 else WORDS.findall(p))])
            else:
                split.append(WORDS.findall(text))
        cache = self.cache
        if len(cache) > CACHE_WORDS:
            cache.clear()
        if not cache:
            cache.update({t: i.to_bytes(4, "little") for t, i in self.special.items()})
        new = list({w for words in split for w in words if w not in cache})
        known = dict(zip(new, self.encode_words(new))) if new else {}
        cache.update({w: t for w, t in known.items() if len(w) <= CACHED_LENGTH})
        long = {w: t for w, t in known.items() if len(w) > CACHED_LENGTH}
        out = []
        for words in split:
            found = [cache[w] if w in cache else long[w] for w in words] if long else map(cache.__getitem__, words)
            out.append(np.frombuffer(b"".join(found), "<u4"))
        return out

    def decode(self, tokens: np.ndarray) -> str:
        """The text of token numbers; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.spelled.__getitem__, tokens.tolist())).decode("utf-8", "replace")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


_codecs: dict[str, BytePairCodec] = {}


def codec(path: str) -> BytePairCodec:
    """The codec of a file, read once per Python worker."""
    if path not in _codecs:
        _codecs[path] = BytePairCodec(path)
    return _codecs[path]


def encode_decode(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, tokens, decoded) for every row of ``docs``: the token numbers of the whole
    text and the text they decode to. Null and empty texts have no tokens and decode to
    the empty text. ``path`` must be readable on every executor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(path)
        for batch in pieces(batches, "text", PIECE_BYTES):
            found = coder.encode([t or "" for t in batch.column("text").to_pylist()])
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            values = np.concatenate(found).astype(np.int32) if found else np.zeros(0, np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(values))
            decoded = pa.array([coder.decode(t) for t in found], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), tokens, decoded], ["doc_id", "tokens", "decoded"])

    kind = docs.schema[id_col].dataType.simpleString()
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(run, f"doc_id {kind}, tokens array<int>, decoded string")
