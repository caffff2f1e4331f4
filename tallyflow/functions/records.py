"""Column expressions that turn message payloads into named string fields.

Records are delimited text with no header, quoting or trimming. Splitting
follows the classic Java ``String.split`` rule the original jobs relied on:
trailing empty fields vanish, so ``a,b,,`` has two fields, a line made only
of separators has none and an empty line has one empty field.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(payload: Column | str) -> Column:
    """Binary payload as text; invalid UTF-8 bytes become U+FFFD, NULL stays NULL."""
    return F.make_valid_utf8(_col(payload).cast("string"))


def is_valid_utf8(payload: Column | str) -> Column:
    """True when a binary payload is a valid UTF-8 byte sequence."""
    return F.is_valid_utf8(_col(payload).cast("string"))


def split_fields(text: Column | str, sep: str = ",") -> Column:
    """Split at every ``sep`` with trailing empty fields dropped.

    Returns ``array<string>``; NULL text gives NULL.
    """
    t = _col(text)
    quoted = re.escape(sep) if len(sep) == 1 else "\\Q" + sep + "\\E"
    # few texts end with a separator, and only these need the regular expression
    stripped = F.when(t.endswith(sep), F.regexp_replace(t, f"(?:{quoted})+\\z", "")).otherwise(t)
    only_separators = (F.length(t) > 0) & (F.length(stripped) == 0)
    return (
        F.when(only_separators, F.array().cast("array<string>"))
        .otherwise(F.split(stripped, quoted, -1))
    )


def split_every(text: Column | str, sep: str) -> Column:
    """Split at every ``sep``, keeping trailing empty fields (tab files)."""
    quoted = re.escape(sep) if len(sep) == 1 else "\\Q" + sep + "\\E"
    return F.split(_col(text), quoted, -1)


def has_field_count(text: Column | str, n: int, sep: str = ",") -> Column:
    """True when ``text`` splits into exactly ``n`` fields (trailing empty
    fields dropped), tested by one regular expression without splitting.

    Used as the arity filter: the optimizer pushes filters below the
    projection that splits, and a match is cheaper than a second split.
    """
    q = re.escape(sep) if len(sep) == 1 else "\\Q" + sep + "\\E"
    other = f"(?:(?!{q}).)" if len(sep) > 1 else f"[^{q}]"
    t = _col(text)
    if n == 0:
        return t.rlike(f"\\A(?:{q})+\\z")
    if n == 1:
        return (t == "") | t.rlike(f"(?s)\\A{other}+(?:{q})*\\z")
    return t.rlike(f"(?s)\\A{other}*(?:{q}{other}*){{{n - 2}}}{q}{other}+(?:{q})*\\z")


def field_count(text: Column | str, sep: str = ",") -> Column:
    """Number of fields under :func:`split_fields`; NULL for NULL text."""
    return F.when(_col(text).isNotNull(), F.size(split_fields(text, sep)))


def field_at(text: Column | str, i: int, sep: str = ",") -> Column:
    """Field ``i`` (from 0) of a text that has more than ``i`` fields.

    Cheaper than :func:`split_fields` where each field is looked at on its own.
    """
    return F.substring_index(F.substring_index(_col(text), sep, i + 1), sep, -1)


def bind_fields(fields: Column | str, names: Sequence[str]) -> list[Column]:
    """Bind array elements by position to string columns named ``names``."""
    arr = _col(fields)
    return [F.get(arr, i).alias(n) for i, n in enumerate(names)]


def parse_records(
    df: DataFrame,
    names: Sequence[str],
    text: Column | str = "text",
    keep: Sequence[str] = (),
    sep: str = ",",
) -> DataFrame:
    """Keep records of exactly ``len(names)`` fields and name the fields.

    Records of any other count, and NULL text, are dropped silently: one feed
    carries several record shapes told apart by their field count.
    ``keep`` lists input columns carried along (offsets, broker time, ...).
    """
    arr = "__fields"
    shaped = df.where(has_field_count(text, len(names), sep))
    parsed = shaped.select(*keep, split_fields(text, sep).alias(arr))
    return parsed.select(*keep, *bind_fields(arr, names))


def parse_prefix(df: DataFrame, names: Sequence[str], text: Column | str = "value", sep: str = ",") -> DataFrame:
    """Take the first ``len(names)`` fields of every line, ignoring extras.

    A line with fewer fields makes the job fail when it runs, as a load of
    malformed text must not silently shrink.
    """
    arr = "__fields"
    n = len(names)
    parsed = df.select(split_fields(text, sep).alias(arr), _col(text).alias("__line"))
    checked = parsed.select(
        F.when(
            F.coalesce(F.size(arr), F.lit(-1)) < n,
            F.raise_error(F.concat(F.lit(f"line has fewer than {n} fields: "), F.coalesce(F.col("__line"), F.lit("NULL")))),
        ).alias("__check"),
        F.col(arr),
    )
    return checked.select(*[F.coalesce(F.col("__check").cast("string"), F.get(F.col(arr), i)).alias(nm) for i, nm in enumerate(names)])


def prefix_label(value: Column | str, prefix: str) -> Column:
    """Prepend a fixed label to a field; NULL stays NULL."""
    return F.concat(F.lit(prefix), _col(value))


def join_fields(columns: Sequence[Column | str], sep: str = ",") -> Column:
    """Encode columns as one delimited line; a NULL becomes an empty field in place.

    Unlike ``concat_ws`` this never drops a NULL and shifts later fields.
    """
    return F.array_join(F.array(*[_col(c).cast("string") for c in columns]), sep, "")
