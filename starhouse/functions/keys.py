"""Stable surrogate keys.

A dimension row's id is a pure function of its natural key, so ids do not
depend on partitioning, row order or earlier runs, and a member keeps its id
when later batches add other members. No single-partition sort or global
counter is needed, which keeps id assignment fully parallel.

The key columns are encoded injectively: each value becomes ``<length>:<text>``
(``N`` for null) and the parts are joined with ``|``. The id is the first 15 hex
digits of the encoding's MD5, a non-negative 60-bit integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_text(*cols: str | Column) -> Column:
    """Injective text encoding of a tuple of values; nulls are distinct from any text."""
    parts = []
    for c in cols:
        v = (F.col(c) if isinstance(c, str) else c).cast("string")
        parts.append(F.coalesce(F.concat(F.length(v).cast("string"), F.lit(":"), v), F.lit("N")))
    return F.concat_ws("|", *parts)


def stable_id(*cols: str | Column) -> Column:
    """Non-negative 60-bit id derived from the values of ``cols``."""
    return F.conv(F.substring(F.md5(key_text(*cols)), 1, 15), 16, 10).cast("bigint")


def stable_id_sql(*cols: str) -> str:
    """The same id as DuckDB SQL text, for reference queries."""
    parts = [f"coalesce(length(CAST({c} AS VARCHAR)) || ':' || CAST({c} AS VARCHAR), 'N')" for c in cols]
    text = " || '|' || ".join(parts)
    return f"('0x' || substr(md5({text}), 1, 15))::BIGINT"
