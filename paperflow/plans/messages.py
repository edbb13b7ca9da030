"""Queries over the topic messages: decoding, rejects, resends, the paper store and metrics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperflow.functions import codec, fields
from paperflow.functions.fields import epoch_floor
from paperflow.functions.digest import row_digest
from paperflow.operators import upsert, windows
from paperflow.operators.enrich import Taxonomy
from paperflow.schemas import PAPER_COLUMNS, PAPER_FIELDS, STORE_COLUMNS
from paperflow.sources import messages as msg
from paperflow.sources import tables

RECORD_FIELDS = PAPER_COLUMNS[1:]


def decoded_messages(spark: SparkSession, folder: str, topic: str | None = None,
                     dedup: bool = True) -> DataFrame:
    """Messages (optionally of one topic), decoded, with their reject reason.

    With ``dedup`` each message identity appears once.  Callers that only need a few
    columns pass ``dedup=False`` and drop landed copies after projecting, so the
    shuffle carries narrow rows instead of whole message bodies.
    """
    m = tables.messages(spark, folder, ["key", "value", "topic", "partition", "offset", "timestamp"])
    if topic:
        m = m.where(F.col("topic") == topic)
    if not dedup:
        return msg.decode(tables.spread(m))
    return msg.decode(msg.distinct_messages(m))


def message_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every message decoded into the 14 paper fields, bad input kept as nulls and flagged."""
    return decoded_messages(spark, folder).select(*msg.IDENTITY, *PAPER_COLUMNS, "corrupt")


def message_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that cannot be applied, with the first reason that holds."""
    return (decoded_messages(spark, folder, dedup=False).where(F.col("reason").isNotNull())
            .select(*msg.IDENTITY, "reason", "raw").dropDuplicates(msg.IDENTITY))


def message_resends(spark: SparkSession, folder: str) -> DataFrame:
    """Per paper key: messages sent, distinct records among them, and topics used."""
    ok = msg.accepted(decoded_messages(spark, folder, dedup=False))
    # Records are compared by a digest, so only narrow rows are shuffled.
    narrow = ok.select(*msg.IDENTITY, "key", row_digest(ok.select(*PAPER_COLUMNS)).alias("record"))
    once = narrow.dropDuplicates(msg.IDENTITY)
    return once.groupBy("key").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("record").alias("distinct_records"),
        F.count_distinct("topic").alias("topics"),
    )


def row_ids(spark: SparkSession, folder: str) -> DataFrame:
    """A random version-4 UUID for every accepted message identity."""
    ok = msg.accepted(decoded_messages(spark, folder, dedup=False))
    return ok.select(*msg.IDENTITY).distinct().select("*", F.expr("uuid()").alias("row_id"))


def topic_arrivals_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, rejects and distinct accepted keys per topic and UTC minute."""
    d = decoded_messages(spark, folder, dedup=False)
    d = d.select(*msg.IDENTITY, "timestamp", "key", "reason").dropDuplicates(msg.IDENTITY)
    ok = F.col("reason").isNull()
    return (d.groupBy("topic", epoch_floor("timestamp", 60).alias("minute"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count(F.when(~ok, F.lit(1))).alias("rejected"),
                 F.count_distinct(F.when(ok, F.col("key"))).alias("distinct_keys")))


def landed_message_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Message identities written more than once, and whether the copies are identical."""
    m = tables.messages(spark, folder)
    return (m.select(*msg.IDENTITY, row_digest(m).alias("_row")).groupBy(*msg.IDENTITY)
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("_row").alias("_variants"))
            .where(F.col("copies") > 1)
            .select(*msg.IDENTITY, "copies", (F.col("_variants") == 1).alias("identical")))


def message_unknown_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level JSON members the record schema does not know, per topic."""
    m = tables.spread(tables.messages(spark, folder, ["value", "topic", "partition", "offset"]))
    objects = (m.select(*msg.IDENTITY, msg.raw_text("value").alias("raw"))
               .where(codec.is_object(codec.parse(F.col("raw")), F.col("raw"))))
    unknown = F.array_except(F.json_object_keys("raw"), F.array(*map(F.lit, PAPER_COLUMNS)))
    found = objects.select(*msg.IDENTITY, unknown.alias("fields")).where(F.size("fields") > 0).dropDuplicates(msg.IDENTITY)
    members = found.select(*msg.IDENTITY, F.explode("fields").alias("field"))
    return (members.groupBy("topic", "field")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.min(F.struct("partition", "offset")).alias("first"))
            .select("topic", "field", "messages", F.col("first.partition").alias("first_partition"),
                    F.col("first.offset").alias("first_offset")))


def message_key_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose broker key is set but is not the paper key inside their record.

    Keyed delivery keeps a paper's updates in one partition, in order; a producer that
    keys messages with something else breaks that, and these rows find it.
    """
    m = tables.spread(tables.messages(spark, folder, ["key", "value", *msg.IDENTITY]))
    keyed = m.where(F.col("key").isNotNull()).withColumn("broker_key", F.col("key").cast("string"))
    records = msg.decode(keyed, [*msg.IDENTITY, "broker_key"]).withColumnRenamed("key", "record_key")
    return (records.where(~F.col("broker_key").eqNullSafe(F.col("record_key")))
            .select(*msg.IDENTITY, "broker_key", "record_key").dropDuplicates(msg.IDENTITY))


# --- batch window metrics --------------------------------------------------------------

def live_accepted(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted live messages, one per identity, with the columns the metrics read."""
    d = msg.accepted(decoded_messages(spark, folder, msg.LIVE_TOPIC, dedup=False))
    narrow = d.select(*msg.IDENTITY, "timestamp", "key", windows.LABEL, "page_num")
    return narrow.dropDuplicates(msg.IDENTITY)


def window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Live messages per 10-second window of the message timestamp and label."""
    return windows.window_counts(live_accepted(spark, folder))


def window_avg_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Mean positive page count of live messages per 10-second window and label."""
    return windows.window_avg_pages(live_accepted(spark, folder))


def metrics_union(spark: SparkSession, folder: str) -> DataFrame:
    """Both window metrics as one table, one metric per row."""
    rows = live_accepted(spark, folder)
    return windows.union_metrics(windows.window_counts(rows), windows.window_avg_pages(rows))


# --- paper store -----------------------------------------------------------------------

def applied_backfill(spark: SparkSession, folder: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Accepted backfill messages, optionally only those consumed before ``cutoff``.

    A stop at ``cutoff`` consumes, in each partition, the offsets before the first
    message stamped at or after it; later offsets are not read even if stamped earlier.
    """
    # Landed copies are identical, so the latest-per-key aggregation needs no de-duplication.
    d = msg.accepted(decoded_messages(spark, folder, msg.BACKFILL_TOPIC, dedup=False))
    if cutoff is None:
        return d
    # Stop offsets come from the raw messages: one row per partition, nothing decoded.
    stops = (tables.messages(spark, folder, ["topic", "partition", "offset", "timestamp"])
             .where((F.col("topic") == msg.BACKFILL_TOPIC) & (F.col("timestamp") >= F.lit(cutoff)))
             .groupBy("topic", "partition").agg(F.min("offset").alias("_stop")))
    return (d.join(stops, ["topic", "partition"], "left")
            .where(F.col("_stop").isNull() | (F.col("offset") < F.col("_stop")))
            .drop("_stop"))


def _store_after(spark: SparkSession, folder: str, cutoff: dt.datetime | None = None) -> DataFrame:
    latest = upsert.latest_per_key(applied_backfill(spark, folder, cutoff))
    return upsert.merge_into_store(tables.paper_store(spark, folder, STORE_COLUMNS), latest)


def topic_to_paper_store(spark: SparkSession, folder: str) -> DataFrame:
    """The paper store after upserting every applied backfill message, latest per key."""
    return _store_after(spark, folder).select(*STORE_COLUMNS)


DEFAULT_CUTOFF = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)


def paper_store_as_of(spark: SparkSession, folder: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """The paper store as after a stop of the backfill consumer at ``cutoff``."""
    return _store_after(spark, folder, cutoff).select(*STORE_COLUMNS)


def store_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Which store ids the backfill upsert inserts, updates or leaves unchanged."""
    return _store_after(spark, folder).select("_id", "action")


def encode_store_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored paper as the ASCII JSON message the producers send."""
    store = tables.paper_store(spark, folder, STORE_COLUMNS)
    record = [F.col("_id").alias("key")] + [F.col(c) for c in RECORD_FIELDS]
    return store.select(F.col("_id").alias("key"), codec.encode(record).alias("value"))


def relabel_paper_store(spark: SparkSession, folder: str) -> DataFrame:
    """Category labels of every stored paper recomputed from the current taxonomy."""
    taxonomy = Taxonomy(tables.taxonomy(spark, folder))
    store = tables.paper_store(spark, folder, ["_id", "main_category", "categories",
                                               "human_readable_main_category", "human_readable_categories"])
    if taxonomy.inlined:
        main = taxonomy.main_label(F.col("main_category"))
        labels = taxonomy.labels(F.coalesce(F.col("categories"), F.array().cast("array<string>")))
        relabelled = store.select("_id", "main_category", main.alias("new_main"), labels.alias("new_labels"),
                                  "human_readable_main_category", "human_readable_categories")
    else:
        relabelled = _relabel_by_join(store, taxonomy)
    changed = ~(F.col("new_main").eqNullSafe(F.col("human_readable_main_category"))
                & F.col("new_labels").eqNullSafe(F.col("human_readable_categories")))
    return relabelled.select("_id", "main_category", F.col("new_main").alias("human_readable_main_category"),
                             F.col("new_labels").alias("human_readable_categories"), changed.alias("changed"))


def _relabel_by_join(store: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    from paperflow.operators.enrich import _labels_by_join, with_main_label
    staged = store.withColumnRenamed("human_readable_main_category", "_old_main") \
        .withColumnRenamed("human_readable_categories", "_old_labels") \
        .withColumn("categories", F.coalesce(F.col("categories"), F.array().cast("array<string>")))
    out = _labels_by_join(with_main_label(staged, taxonomy), taxonomy)
    return out.select("_id", "main_category", F.col("human_readable_main_category").alias("new_main"),
                      F.col("human_readable_categories").alias("new_labels"),
                      F.col("_old_main").alias("human_readable_main_category"),
                      F.col("_old_labels").alias("human_readable_categories"))


# --- DuckDB reference queries ----------------------------------------------------------

def _sql_member(name: str, dtype) -> tuple[str, str]:
    """(ok, value) DuckDB expressions for one record member of JSON ``j``."""
    path = f"'$.{name}'"
    kind = f"json_type(j, {path})"
    simple = dtype.simpleString()
    if simple == "string":
        return (f"({kind} IS NULL OR {kind} IN ('NULL', 'VARCHAR'))",
                f"CASE WHEN {kind} = 'VARCHAR' THEN json_extract_string(j, {path}) END")
    if simple == "boolean":
        return (f"({kind} IS NULL OR {kind} IN ('NULL', 'BOOLEAN'))",
                f"CASE WHEN {kind} = 'BOOLEAN' THEN json_extract_string(j, {path}) = 'true' END")
    if simple == "int":
        cast = f"TRY_CAST(json_extract_string(j, {path}) AS INTEGER)"
        return (f"({kind} IS NULL OR {kind} = 'NULL' OR ({kind} IN ('BIGINT', 'UBIGINT') AND {cast} IS NOT NULL))",
                f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT') THEN {cast} END")
    elem_ok = (f"coalesce(list_bool_and(list_transform(json_type(j, '$.{name}[*]'), "
               f"lambda t: t IN ('VARCHAR', 'NULL'))), true)")
    ok = f"({kind} IS NULL OR {kind} = 'NULL' OR ({kind} = 'ARRAY' AND {elem_ok}))"
    return ok, f"CASE WHEN {kind} = 'ARRAY' AND {elem_ok} THEN json_extract_string(j, '$.{name}[*]') END"


def _decoded_cte(where: str = "") -> str:
    oks, vals = [], []
    for name, dtype in PAPER_FIELDS:
        ok, val = _sql_member(name, dtype)
        oks.append(ok)
        vals.append(f"{val} AS {name}")
    return f"""
m AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM messages {where}),
d0 AS (SELECT topic, partition, "offset", timestamp, decode(value) AS raw FROM m),
d1 AS (SELECT *, CASE WHEN raw IS NOT NULL AND json_valid(raw) AND json_type(raw) = 'OBJECT'
                      THEN raw::JSON END AS j FROM d0),
d2 AS (SELECT topic, partition, "offset", timestamp, raw, j, j IS NOT NULL AS obj,
              NOT ({' AND '.join(oks)}) AS bad,
              {', '.join(vals)}
       FROM d1),
decoded AS (
  SELECT *,
    raw IS NOT NULL AND (NOT obj OR bad) AS corrupt,
    CASE WHEN raw IS NULL THEN 'null_value' WHEN NOT obj THEN 'bad_json' WHEN bad THEN 'bad_field'
         WHEN key IS NULL OR key = '' THEN 'no_key' END AS reason
  FROM d2)
"""


DECODED_MESSAGES_CTE = _decoded_cte()
LIVE_DECODED_CTE = _decoded_cte("WHERE topic = 'paper-live'")
BACKFILL_DECODED_CTE = _decoded_cte("WHERE topic = 'paper-backfill'")

MESSAGE_DECODE_SQL = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT topic, partition, "offset", {', '.join(PAPER_COLUMNS)}, corrupt FROM decoded
"""

MESSAGE_REJECTS_SQL = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT topic, partition, "offset", reason, raw FROM decoded WHERE reason IS NOT NULL
"""

MESSAGE_RESENDS_SQL = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT key, count(*) AS messages,
       count(DISTINCT ({', '.join(PAPER_COLUMNS)})) AS distinct_records,
       count(DISTINCT topic) AS topics
FROM decoded WHERE reason IS NULL GROUP BY key
"""

TOPIC_ARRIVALS_PER_MINUTE_SQL = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT topic, date_trunc('minute', timestamp) AS minute, count(*) AS messages,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       count(DISTINCT key) FILTER (WHERE reason IS NULL) AS distinct_keys
FROM decoded GROUP BY ALL
"""

LANDED_MESSAGE_REPEATS_SQL = """
SELECT topic, partition, "offset", count(*) AS copies,
       count(DISTINCT (key, value, topic, partition, "offset", timestamp, timestampType)) = 1 AS identical
FROM messages GROUP BY topic, partition, "offset" HAVING count(*) > 1
"""

MESSAGE_UNKNOWN_FIELDS_SQL = f"""
WITH {DECODED_MESSAGES_CTE},
members AS (
  SELECT DISTINCT topic, partition, "offset", unnest(json_keys(j)) AS field FROM decoded WHERE obj)
SELECT topic, field, count(*) AS messages,
       min(partition) AS first_partition,
       arg_min("offset", (partition, "offset")) AS first_offset
FROM members
WHERE field NOT IN ({', '.join(f"'{c}'" for c in PAPER_COLUMNS)})
GROUP BY topic, field
"""

MESSAGE_KEY_MISMATCH_SQL = f"""
WITH {DECODED_MESSAGES_CTE},
b AS (SELECT DISTINCT topic, partition, "offset", decode(key) AS broker_key FROM messages WHERE key IS NOT NULL)
SELECT b.topic, b.partition, b."offset", b.broker_key, d.key AS record_key
FROM b JOIN decoded d USING (topic, partition, "offset")
WHERE b.broker_key IS DISTINCT FROM d.key
"""

WINDOW_COUNTS_SQL = f"""
WITH {LIVE_DECODED_CTE}
SELECT time_bucket(INTERVAL 10 SECOND, timestamp) AS window_start,
       time_bucket(INTERVAL 10 SECOND, timestamp) + INTERVAL 10 SECOND AS window_end,
       human_readable_main_category, count(*) AS count
FROM decoded WHERE reason IS NULL GROUP BY ALL
"""

WINDOW_AVG_PAGES_SQL = f"""
WITH {LIVE_DECODED_CTE}
SELECT time_bucket(INTERVAL 10 SECOND, timestamp) AS window_start,
       time_bucket(INTERVAL 10 SECOND, timestamp) + INTERVAL 10 SECOND AS window_end,
       human_readable_main_category, avg(page_num) AS avg_pages
FROM decoded WHERE reason IS NULL AND page_num > 0 GROUP BY ALL
"""

METRICS_UNION_SQL = f"""
SELECT window_start, window_end, human_readable_main_category, 'count' AS metric, count,
       CAST(NULL AS DOUBLE) AS avg_pages FROM ({WINDOW_COUNTS_SQL})
UNION ALL
SELECT window_start, window_end, human_readable_main_category, 'avg_pages' AS metric,
       CAST(NULL AS BIGINT) AS count, avg_pages FROM ({WINDOW_AVG_PAGES_SQL})
"""


def _store_sql(cutoff: str | None) -> str:
    consumed = "applied"
    stops = ""
    if cutoff:
        stops = f""",
stops AS (SELECT topic, partition, min("offset") AS stop FROM decoded
          WHERE timestamp >= TIMESTAMPTZ '{cutoff}' GROUP BY ALL),
consumed AS (SELECT a.* FROM applied a LEFT JOIN stops s USING (topic, partition)
             WHERE s.stop IS NULL OR a."offset" < s.stop)"""
        consumed = "consumed"
    return f"""
WITH {BACKFILL_DECODED_CTE},
applied AS (SELECT * FROM decoded WHERE reason IS NULL){stops},
part_last AS (SELECT key, partition, arg_max(timestamp, "offset") AS ts, max("offset") AS off
              FROM {consumed} GROUP BY key, partition),
winner AS (SELECT key, arg_max(partition, (ts, partition)) AS partition, arg_max(off, (ts, partition)) AS off
           FROM part_last GROUP BY key),
latest AS (SELECT c.key AS _id, {', '.join('c.' + f for f in RECORD_FIELDS)}
           FROM {consumed} c JOIN winner w ON c.key = w.key AND c.partition = w.partition AND c."offset" = w.off),
merged AS (
  SELECT coalesce(l._id, s._id) AS _id,
         {', '.join(f'CASE WHEN l._id IS NOT NULL THEN l.{f} ELSE s.{f} END AS {f}' for f in RECORD_FIELDS)},
         CASE WHEN s._id IS NULL THEN 'inserted'
              WHEN l._id IS NOT NULL AND NOT ({' AND '.join(f'l.{f} IS NOT DISTINCT FROM s.{f}' for f in RECORD_FIELDS)})
              THEN 'updated' ELSE 'unchanged' END AS action
  FROM latest l FULL OUTER JOIN paper_store s ON l._id = s._id)
"""


TOPIC_TO_PAPER_STORE_SQL = _store_sql(None) + f"SELECT {', '.join(STORE_COLUMNS)} FROM merged"
PAPER_STORE_AS_OF_SQL = _store_sql("2024-03-05 00:00:00+00") + f"SELECT {', '.join(STORE_COLUMNS)} FROM merged"
STORE_CHANGE_SUMMARY_SQL = _store_sql(None) + "SELECT _id, action FROM merged"

RELABEL_PAPER_STORE_SQL = """
WITH tax AS (SELECT map(list(code), list(label)) AS m FROM taxonomy),
r AS (
  SELECT s._id, s.main_category,
         coalesce(tax.m[s.main_category], 'Other') AS new_main,
         list_filter(list_transform(list_filter(coalesce(s.categories, []),
                       lambda c: c IS NOT NULL AND NOT regexp_matches(c, '^[0-9]')),
                     lambda c: tax.m[c]), lambda x: x IS NOT NULL) AS new_labels,
         s.human_readable_main_category AS old_main, s.human_readable_categories AS old_labels
  FROM paper_store s, tax)
SELECT _id, main_category, new_main AS human_readable_main_category,
       new_labels AS human_readable_categories,
       NOT (new_main IS NOT DISTINCT FROM old_main AND new_labels IS NOT DISTINCT FROM old_labels) AS changed
FROM r
"""


# --- effect of the next taxonomy -------------------------------------------------------

def label_rename_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per code whose label changes with the next taxonomy version, the stored papers that change.

    Codes that only one version has are included.  Papers are counted by main category, by
    category list, and by either; digit-led codes never label a list, and a main category
    without a label counts as 'Other' in both versions.
    """
    old = tables.taxonomy(spark, folder).select("code", F.col("label").alias("old_label"))
    new = tables.read_table(spark, folder, "taxonomy_next", ["code", "label"]).select("code", F.col("label").alias("new_label"))
    changed = old.join(new, "code", "full_outer").where(~F.col("old_label").eqNullSafe(F.col("new_label")))
    store = tables.paper_store(spark, folder, ["main_category", "categories"])
    listed = F.coalesce("categories", F.array().cast("array<string>"))
    codes = store.select("main_category", listed.alias("listed"), F.explode(
        F.array_distinct(F.array_append(listed, F.col("main_category")))).alias("code")).where(F.col("code").isNotNull())
    main = F.coalesce(F.col("code") == F.col("main_category"), F.lit(False))
    in_list = F.coalesce(F.array_contains("listed", F.col("code")), F.lit(False)) & ~fields.starts_with_digit(F.col("code"))
    used = codes.groupBy("code").agg(F.count_if(main).alias("main"), F.count_if(in_list).alias("listed"),
                                     F.count_if(main | in_list).alias("either"))
    relabelled = F.coalesce("old_label", F.lit("Other")) != F.coalesce("new_label", F.lit("Other"))
    n = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return changed.join(used, "code", "left").select(
        "code", "old_label", "new_label", n(F.when(relabelled, F.col("main"))).alias("main_papers"), n(F.col("listed")).alias("list_papers"),
        n(F.when(relabelled, F.col("either")).otherwise(F.col("listed"))).alias("papers"))


LABEL_RENAME_IMPACT_SQL = """
WITH changed AS (
  SELECT coalesce(o.code, n.code) AS code, o.label AS old_label, n.label AS new_label
  FROM taxonomy o FULL JOIN taxonomy_next n ON o.code = n.code WHERE o.label IS DISTINCT FROM n.label),
hits AS (
  SELECT c.code, p._id,
         p.main_category IS NOT DISTINCT FROM c.code AND coalesce(old_label, 'Other') <> coalesce(new_label, 'Other') AS main,
         coalesce(list_contains(p.categories, c.code), false) AND NOT regexp_matches(c.code, '^[0-9]') AS listed
  FROM changed c CROSS JOIN paper_store p)
SELECT c.code, old_label, new_label, count(*) FILTER (main) AS main_papers, count(*) FILTER (listed) AS list_papers,
       count(*) FILTER (main OR listed) AS papers
FROM changed c LEFT JOIN hits USING (code) GROUP BY ALL
"""
