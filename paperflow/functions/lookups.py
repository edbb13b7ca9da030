"""Small reference tables inlined as literals, behind a size check.

The subject taxonomy and the stop-word list are dimension tables of a few hundred
rows.  Inlining them as a map or array literal keeps label lookup and stop-word
removal stateless: no join, no shuffle and no streaming state.  A table is only
inlined when it holds at most ``limit`` rows; callers get ``None`` above that and
use their join-based path instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest reference table that is inlined into a query plan.
MAX_INLINE_ROWS = 20_000


def inline_map(table: DataFrame, key: str, value: str, limit: int = MAX_INLINE_ROWS) -> Column | None:
    """``table`` as a map literal ``key -> value``, or None when it exceeds ``limit`` rows."""
    rows = table.select(key, value).where(F.col(key).isNotNull()).limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    if not rows:
        return F.create_map().cast("map<string,string>")
    keys = F.array(*[F.lit(r[0]) for r in rows])
    values = F.array(*[F.lit(r[1]) for r in rows])
    return F.map_from_arrays(keys, values)


def inline_array(table: DataFrame, column: str, limit: int = MAX_INLINE_ROWS) -> Column | None:
    """The distinct values of ``column`` as an array literal, or None above ``limit`` rows."""
    rows = table.select(column).where(F.col(column).isNotNull()).limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    values = sorted({r[0] for r in rows})
    if not values:
        return F.array().cast("array<string>")
    return F.array(*[F.lit(v) for v in values])


def lookup(mapping: Column, code: Column) -> Column:
    """Value of ``code`` in ``mapping``; null for a miss or a null code."""
    return F.try_element_at(mapping, code)
