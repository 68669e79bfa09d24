"""Text pieces of raw log lines."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_item(text: str | Column, separator: str, index: int) -> Column:
    """Piece ``index`` (0-based) of ``text`` split at every ``separator``; empty pieces
    count, including trailing ones. Null when there are too few pieces."""
    return F.get(F.split(_col(text), re.escape(separator)), index)


def trailing_pieces_dropped(text: str | Column, separator: str) -> Column:
    """The pieces of ``text`` split at every ``separator`` (a single character), empty
    pieces kept except trailing ones: ``'a  b '`` gives ``['a', '', 'b']``."""
    return F.split(F.rtrim(_col(text), F.lit(separator)), re.escape(separator))


def java_split_item(text: str | Column, separator: str, index: int) -> Column:
    """As ``split_item``, but trailing empty pieces are dropped first: ``'a b '`` has
    two pieces. ``separator`` is a single character."""
    return F.get(trailing_pieces_dropped(text, separator), index)


def trim_spaces(text: str | Column) -> Column:
    """Removes leading and trailing space characters; tabs and other blanks stay."""
    return F.trim(_col(text))
