"""Secret scanning: credential patterns, and strings that compression cannot explain.

Beside fixed patterns, every value that stands near a sensitive word is measured by its
novelty: the bytes that a zstandard frame of the surrounding text grows by when the value
is appended, with a dictionary of common identifiers. Words, identifiers and values that
the text repeats add little; random keys add nearly all of their information."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm.common import pieces

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
SHORTEST_ASSIGNED = 6
KINDS = ("assign", "access", "hex", "novel")

#: Words that make the text around them sensitive.
SENSITIVE = re.compile(
    r"(?<![a-z])(?:password|passwd|pwd|secret|token|api.?key|credential|private.?key|access.?key|auth|bearer|signature)", re.ASCII | re.IGNORECASE
)
#: Values have letters and digits, as generated keys do.
VALUE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}", re.ASCII)
REACH = 80
CONTEXT = 400
#: Compressed bytes per character from which a value counts as incompressible. A short
#: random value is stored as it is, one byte per character; words found before cost less.
NOVELTY = 0.9

#: Identifiers and placeholders that code uses around credentials.
IDENTIFIERS = (
    "access account address admin application args array async authentication authorization base64 begin bool buffer "
    "bytes callback certificate change_me char class client config configuration connection const content context "
    "cookie count create credentials data database date debug decode default delete description dict digest domain "
    "dummy else encode encoding endpoint environment error example exception expires export false file filter "
    "float format function get hash header headers host http https identifier import index init input int integer "
    "interface internal json key keys length level license list local localhost logger login manager map message "
    "method model module name namespace null number object options order output package parameter params password "
    "path placeholder port print private process production property protected provider public query random read "
    "record region register remote replace request required response result return return_value sample schema script "
    "secret select self server service session settings signature source staging static status storage string struct "
    "system table target template test testing text this timeout timestamp token true type undefined unique update "
    "upload url user username utf8 value values variable vector version void warning width window with write your"
)


class NoveltyMeter:
    """Marginal compressed size of values after their surroundings, in lower case."""

    def __init__(self, identifiers: str = IDENTIFIERS):
        words = identifiers.split()
        primer = zstandard.ZstdCompressionDict(" ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=19, dict_data=primer, write_content_size=False)

    def size(self, text: str) -> int:
        return len(self.compressor.compress(text.encode("utf-8", "surrogatepass")))

    def novelty(self, before: str, value: str, after: str) -> float:
        """Compressed bytes per character that ``value`` adds to the text around it."""
        around = (before + after).lower()
        return (self.size(around + value.lower()) - self.size(around)) / len(value)


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the fixed patterns, in code points."""
    spans = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= SHORTEST_ASSIGNED]
    spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)] if "AKIA" in text else []
    return spans + [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]


def novel_spans(text: str, known: list[tuple[int, int, str]], meter: NoveltyMeter) -> list[tuple[int, int, str]]:
    """Incompressible values within ``REACH`` characters of a sensitive word, before or
    after it, that no other finding covers."""
    words = [m.span() for m in SENSITIVE.finditer(text)]
    if not words:
        return []
    begins = [a for a, _ in words]
    covered = sorted((a, b) for a, b, _ in known)
    found, at = [], 0
    for value in VALUE.finditer(text):
        start, end = value.span()
        # The last sensitive word before the value and the first one after it decide.
        following = bisect_left(begins, start)
        after_word = following and start <= words[following - 1][1] + REACH
        before_word = following < len(words) and begins[following] <= end + REACH
        while at < len(covered) and covered[at][1] <= start:
            at += 1
        if not (after_word or before_word) or (at < len(covered) and covered[at][0] < end):
            continue
        before, after = text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT]
        if meter.novelty(before, value[0], after) >= NOVELTY:
            found.append((start, end, "novel"))
    return found


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, spans) for every row of ``docs``; spans are (start, end, kind) in code
    points, end exclusive, ordered by start and then kind.

    Kinds: ``assign`` (a credential name with a value), ``access`` (access key ids),
    ``hex`` (long hexadecimal strings) and ``novel`` (incompressible values near a
    sensitive word). Null and empty texts have no spans."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meter = NoveltyMeter()
        for batch in pieces(batches, "text"):
            rows = []
            for text in batch.column("text").to_pylist():
                base = base_spans(text or "")
                spans = base + novel_spans(text or "", base, meter)
                spans.sort(key=lambda s: (s[0], KINDS.index(s[2])))
                rows.append([{"start": a, "end": b, "kind": k} for a, b, k in spans])
            kind = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64(), "kind": pa.string()}))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind)], ["doc_id", "spans"])

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, spans array<struct<start:long,end:long,kind:string>>")
