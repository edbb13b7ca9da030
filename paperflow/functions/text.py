"""Text splitting, keywords, author names and search tokens, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space for tokens: the ASCII controls, the information separators
# U+001C..U+001F, NEL, no-break space and the Unicode space separators, line and
# paragraph separators.  Written as a Java regex character class.
UNICODE_SPACE = (r"[ \t\n\x0B\f\r\x1C-\x1F\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
                 r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

# Search splits on every run of characters that are neither letters nor digits.
NON_ALNUM = r"[^\p{L}\p{N}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """Tokens of a text split on runs of white space; a null text has none."""
    parts = F.split(F.coalesce(_col(text), F.lit("")), UNICODE_SPACE + "+")
    return F.array_remove(parts, "")


def word_count(text: Column | str) -> Column:
    return F.size(tokens(text))


def is_blank(text: Column | str) -> Column:
    """True when a text is null or holds only white space."""
    return F.size(tokens(text)) == 0


def common_tokens(title: Column | str, summary: Column | str) -> Column:
    """Distinct tokens found in both texts, case and punctuation kept."""
    return F.array_intersect(tokens(title), tokens(summary))


def keywords(title: Column | str, summary: Column | str, stop_words: Column) -> Column:
    """Distinct shared tokens of title and abstract minus stop words, sorted by code point.

    ``stop_words`` is an array column, usually a literal built from the stop-word table.
    """
    return F.array_sort(F.array_except(common_tokens(title, summary), stop_words))


def normalise_name(name: Column | str) -> Column:
    """Author name with outer white space removed and inner runs made one space.

    Empty results become null so that callers can drop them with one filter.
    """
    trimmed = F.regexp_replace(_col(name), f"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$", "")
    single = F.regexp_replace(trimmed, UNICODE_SPACE + "+", " ")
    return F.when(single != "", single)


def canonical_name(name: Column | str) -> Column:
    """Normalised name, lower-cased: variants that differ only in space or case meet."""
    return F.lower(normalise_name(name))


def search_tokens(text: Column | str) -> Column:
    """Lower-cased tokens split on every run of non-letters and non-digits."""
    parts = F.split(F.lower(F.coalesce(_col(text), F.lit(""))), NON_ALNUM)
    return F.array_remove(parts, "")


def jaccard(a: Column, b: Column) -> Column:
    """Jaccard index of two arrays of distinct elements."""
    inter = F.size(F.array_intersect(a, b))
    union = F.size(F.array_union(a, b))
    return F.when(union > 0, inter / union)
