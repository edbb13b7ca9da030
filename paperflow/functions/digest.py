"""Row digests: compare whole rows by a fixed-size hash instead of shuffling them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON form used for digests: nulls written, timestamps to the microsecond.
DIGEST_JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a row's JSON form over all columns of ``df``: equal rows, equal digests.

    Binary columns are written as base64 and arrays element by element, so two rows
    get the same digest exactly when every column is equal (null equal to null).
    Comparing rows by digest lets a shuffle carry 32 bytes instead of whole texts.
    """
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns]), DIGEST_JSON_OPTIONS), 256)
