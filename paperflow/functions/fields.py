"""Per-entry fields of a paper record, as column expressions.

Every function maps columns to a column, so one definition serves batch and
streaming input, stays inside the JVM and never fails a row: malformed input
gives null or the documented default.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_SPACE = r"[ \t\n\x0B\f\r]"

# A comment that starts with a plain page number: optional white space and sign,
# digits, optional white space, then the word "pages" or the end of the text.
PAGE_COUNT_PATTERN = rf"^{ASCII_SPACE}*([+-]?[0-9]+){ASCII_SPACE}*(?:pages|\z)"

# The text between the first "pages," and the first later "figure".
FIGURE_SPAN_PATTERN = r"(?s)pages,(.*?)figure"
SIGNED_INT_PATTERN = rf"^{ASCII_SPACE}*([+-]?[0-9]+){ASCII_SPACE}*\z"

# A date written as digits-digits-digits, nothing else.
DATE_PARTS_PATTERN = r"^([0-9]+)-([0-9]+)-([0-9]+)\z"

# A version suffix: "v" and digits at the end of a key.
VERSION_PATTERN = r"(?s)^(.*)v([0-9]+)\z"

# ISO-8601 instant with seconds and an offset ("Z" or "+hh:mm").
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def paper_key(entry_id: Column | str) -> Column:
    """Paper id: the text after the last '/abs/' of the entry URL, or the id whole."""
    return F.substring_index(_col(entry_id), "/abs/", -1)


def first_version(updated: Column | str, published: Column | str) -> Column:
    """True when updated and published are the same text; null if either is null."""
    return _col(updated) == _col(published)


def published_parts(published: Column | str) -> tuple[Column, Column, Column]:
    """Year, month and day as written before the first 'T'; all null unless all read."""
    day_text = F.substring_index(_col(published), "T", 1)
    parts = [F.regexp_extract(day_text, DATE_PARTS_PATTERN, i).try_cast("int") for i in (1, 2, 3)]
    complete = parts[0].isNotNull() & parts[1].isNotNull() & parts[2].isNotNull()
    year, month, day = (F.when(complete, p) for p in parts)
    return year, month, day


def first_author(authors: Column | str) -> Column:
    """The first listed author, byte for byte; null for a null or empty list."""
    return F.get(_col(authors), 0)


def page_count(comment: Column | str) -> Column:
    """Page count from a comment that starts with a plain number, else -1."""
    digits = F.regexp_extract(_col(comment), PAGE_COUNT_PATTERN, 1)
    return F.coalesce(digits.try_cast("int"), F.lit(-1))


def figure_count(comment: Column | str) -> Column:
    """The integer between 'pages,' and the next 'figure', else null."""
    span = F.regexp_extract(_col(comment), FIGURE_SPAN_PATTERN, 1)
    return F.regexp_extract(span, SIGNED_INT_PATTERN, 1).try_cast("int")


def category_codes(tags: Column | str) -> Column:
    """Tag terms in feed order, without null or empty terms; never null."""
    terms = F.transform(F.coalesce(_col(tags), F.array()), lambda t: t["term"])
    return F.filter(terms, lambda t: t.isNotNull() & (t != ""))


def main_category(categories: Column | str) -> Column:
    """First code up to its first dot, or 'Other' when there is no code."""
    return F.coalesce(F.substring_index(F.get(_col(categories), 0), ".", 1), F.lit("Other"))


def starts_with_digit(code: Column) -> Column:
    return code.rlike("^[0-9]")


def base_id(key: Column | str) -> Column:
    """The key without a trailing version suffix 'v<digits>'."""
    k = _col(key)
    return F.when(k.rlike(VERSION_PATTERN), F.regexp_extract(k, VERSION_PATTERN, 1)).otherwise(k)


def version_number(key: Column | str) -> Column:
    """The number of a trailing 'v<digits>' suffix, else null."""
    return F.regexp_extract(_col(key), VERSION_PATTERN, 2).try_cast("int")


def iso_instant(text: Column | str) -> Column:
    """An ISO-8601 instant with its offset applied; null when the text does not read."""
    return F.try_to_timestamp(_col(text), F.lit(ISO_INSTANT_FORMAT))


def epoch_floor(ts: Column | str, seconds: int) -> Column:
    """Truncate a timestamp to a whole multiple of ``seconds`` since the epoch (UTC)."""
    secs = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(seconds)))
