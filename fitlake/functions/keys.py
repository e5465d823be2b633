"""Row keys and content hashes.

A key hashed from several fields needs an unambiguous text encoding first.
Plain concatenation makes ``('ab', 'c')`` and ``('a', 'bc')`` collide and a
single NULL field turns the whole key NULL.  The ``safe`` encoding writes
each field as ``<length>:<text>``, or ``N`` for NULL, so distinct tuples
always give distinct texts and therefore (barring SHA-256 collisions)
distinct hashes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(column: str | Column) -> Column:
    col = F.col(column) if isinstance(column, str) else column
    return col.cast("string")


def safe_encoding(columns: Sequence[str | Column]) -> Column:
    """Length-prefixed concatenation of ``columns``; NULL fields as ``N``."""
    parts = []
    for column in columns:
        text = _text(column)
        parts.append(
            F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("N"))
        )
    return F.concat(*parts)


def plain_concatenation(columns: Sequence[str | Column]) -> Column:
    """Fields glued together with no separator; NULL if any field is NULL."""
    return F.concat(*[_text(c) for c in columns])


def surrogate_key(columns: Sequence[str | Column], encoding: str = "safe") -> Column:
    """SHA-256 (64 lower-case hex characters) of the encoded ``columns``.

    ``encoding='safe'`` (default) is collision-free and never NULL;
    ``encoding='concat'`` reproduces a plain-concatenation hash, which is
    NULL when any field is NULL.
    """
    if encoding == "safe":
        text = safe_encoding(columns)
    elif encoding == "concat":
        text = plain_concatenation(columns)
    else:
        raise ValueError(f"unknown key encoding: {encoding!r}")
    return F.sha2(text, 256)


def row_hash(df, exclude: Sequence[str] = (), encoding: str = "safe") -> Column:
    """Content hash of every column of ``df`` except ``exclude``."""
    skip = set(exclude)
    return surrogate_key([c for c in df.columns if c not in skip], encoding)
