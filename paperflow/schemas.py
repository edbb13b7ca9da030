"""Schemas, each declared once: landed tables, the Atom entry, the paper record."""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 fields of a paper record, in message order, with their Spark types.
PAPER_FIELDS: list[tuple[str, T.DataType]] = [
    ("key", T.StringType()),
    ("title", T.StringType()),
    ("isVersionOne", T.BooleanType()),
    ("published_year", T.IntegerType()),
    ("published_month", T.IntegerType()),
    ("published_day", T.IntegerType()),
    ("first_author", T.StringType()),
    ("page_num", T.IntegerType()),
    ("main_category", T.StringType()),
    ("categories", T.ArrayType(T.StringType())),
    ("human_readable_main_category", T.StringType()),
    ("human_readable_categories", T.ArrayType(T.StringType())),
    ("abstract", T.StringType()),
    ("keywords", T.ArrayType(T.StringType())),
]

PAPER_COLUMNS = [name for name, _ in PAPER_FIELDS]

# The stored paper: the record with its key renamed to the store's primary key.
STORE_COLUMNS = ["_id"] + PAPER_COLUMNS[1:]

PAPER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in PAPER_FIELDS])

STORE_SCHEMA = T.StructType(
    [T.StructField("_id", T.StringType(), True)]
    + [T.StructField(n, t, True) for n, t in PAPER_FIELDS[1:]])

# A feed entry as landed: the shape the enrichment reads.
ENTRY_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("published", T.StringType()),
    T.StructField("updated", T.StringType()),
    T.StructField("authors", T.ArrayType(T.StringType())),
    T.StructField("comment", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StructType([
        T.StructField("term", T.StringType()),
        T.StructField("scheme", T.StringType()),
    ]))),
    T.StructField("feed", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# One fetched page of the feed service.
FEED_PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("request", T.StringType()),
    T.StructField("start_index", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# Columns of a topic message as the broker source delivers them.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Atom entry as the XML reader sees it.  Element names keep their namespace
# prefix and attributes carry a leading underscore.  Dates and comments are
# declared as text so that nothing is inferred.
ATOM_ENTRY_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("updated", T.StringType()),
    T.StructField("published", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("author", T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))),
    T.StructField("pp:comment", T.StringType()),
    T.StructField("category", T.ArrayType(T.StructType([T.StructField("_term", T.StringType())]))),
])

# The feed document: its reported total and its entries, plus the parser's
# record of a document it could not read.
ATOM_FEED_SCHEMA = T.StructType([
    T.StructField("opensearch:totalResults", T.StringType()),
    T.StructField("entry", T.ArrayType(ATOM_ENTRY_SCHEMA)),
    T.StructField("_corrupt_record", T.StringType()),
])

# Output shape of one expanded feed entry.
FEED_ENTRY_COLUMNS = ["page_id", "position", "id", "title", "summary", "published",
                      "updated", "authors", "comment", "terms"]
