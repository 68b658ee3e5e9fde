"""Packed code values and identity keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .casting import NONE_TOKEN


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def split_packed(col: Column | str) -> tuple[Column, Column]:
    """First and second ``|``-separated parts of a packed value, untrimmed.

    A missing part is null; an empty part stays an empty string.  Which part is the code and
    which the system depends on the table (visits are packed system first).
    """
    parts = F.split(_c(col), r"\|", -1)
    return F.get(parts, 0), F.get(parts, 1)


def content_key(domain: str, cols: list[Column | str]) -> Column:
    """Record identity as text: the domain and every value in field order, joined by pipes.

    A null is written as ``None``; integers in plain decimal.  Values that contain a pipe make
    distinct records share a key, which is why pivoting never trusts the key alone for typing.
    """
    parts = [F.coalesce(_c(c).cast("string"), F.lit(NONE_TOKEN)) for c in cols]
    return F.concat_ws("|", F.lit(domain), *parts)


def text_digest(col: Column | str) -> Column:
    """The 32 bytes of a text's SHA-256, which stand for long keys where rows are sorted or shuffled; null for null."""
    return F.unhex(F.sha2(_c(col), 256))


def natural_key(domain: Column, id_value: Column) -> Column:
    """The domain, a pipe and the entity id as written; null when the id is null."""
    return F.when(id_value.isNotNull(), F.concat(domain, F.lit("|"), id_value))


def null_safe_encoding(cols: list[Column | str]) -> Column:
    """Unambiguous text for an ordered list of values: length-prefixed, with a null marker.

    ``('a', null)`` and ``(null, 'a')`` encode differently, unlike ``concat_ws``.
    """
    pieces = [_encoded(_c(c).cast("string")) for c in cols]
    return F.concat(*pieces) if pieces else F.lit("")


def _encoded(v: Column) -> Column:
    return F.when(v.isNull(), F.lit("N;")).otherwise(F.concat(F.length(v).cast("string"), F.lit(":"), v, F.lit(";")))


def hash_id(cols: list[Column | str]) -> Column:
    """A non-negative 60-bit record id from an ordered list of fields, null-safe.

    The first 15 hex digits of SHA-256 over :func:`null_safe_encoding`.  Collisions become
    likely only near a billion records per table, so ids are never used as grouping keys for
    record identity.
    """
    return _digest_id(null_safe_encoding(cols))


def hash_id_of(values: Column) -> Column:
    """The id that :func:`hash_id` gives for the entries of an array of texts."""
    return _digest_id(F.array_join(F.transform(values, _encoded), ""))


def _digest_id(text: Column) -> Column:
    return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("bigint")


def is_populated(col: Column | str, type_name: str) -> Column:
    """Whether a field counts as filled when ranking rows by completeness.

    Not null; for strings also not empty; for numbers also not -1 (0 counts as filled);
    dates and timestamps only need to be non-null.
    """
    c = _c(col)
    if type_name == "string":
        return c.isNotNull() & (c != F.lit(""))
    if type_name in ("int", "bigint", "float", "double"):
        return c.isNotNull() & (c != F.lit(-1))
    return c.isNotNull()


def completeness(cols: list[tuple[str, str]]) -> Column:
    """Minus one per populated field: lower is more complete, so ascending order prefers it."""
    score = F.lit(0)
    for name, type_name in cols:
        score = score - F.when(is_populated(name, type_name), F.lit(1)).otherwise(F.lit(0))
    return score
