"""Topic messages: identity, decoding against the fixed record schema, and rejects.

A message is identified by (topic, partition, offset); the landing may write one
twice, and such copies are identical.  Decoding is a projection, so it works the
same on a batch table and on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperflow.functions import codec
from paperflow.schemas import PAPER_COLUMNS

IDENTITY = ["topic", "partition", "offset"]

BACKFILL_TOPIC = "paper-backfill"
LIVE_TOPIC = "paper-live"

# Reject reasons, in the order they are tested.
NULL_VALUE, BAD_JSON, BAD_FIELD, NO_KEY = "null_value", "bad_json", "bad_field", "no_key"


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message identity; landed copies are identical, so any one is kept."""
    return messages.dropDuplicates(IDENTITY)


def raw_text(value: Column | str = "value") -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return v.cast("string")


def decode(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Messages with the 14 decoded record fields, ``corrupt`` and ``reason`` added.

    ``keep`` lists message columns to carry (default: identity and timestamp).  The
    text is parsed once; each member's JSON type is read once and drives both its
    value and the mistyped-member flag.
    """
    # Sessions that were not built by this package may still refuse repeated member names.
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    keep = keep if keep is not None else IDENTITY + ["timestamp"]
    texts = messages.select(*keep, raw_text("value").alias("raw"))
    # The parse and the member types come out of one-row generators.  Filters on the
    # decoded fields (such as accepted()) cannot be pushed below a generator's output,
    # so the optimizer never copies the parse into them: it runs once per message.
    parsed = texts.select(*keep, "raw", F.inline(F.array(F.struct(codec.parse(F.col("raw")).alias("_v")))))
    v = F.col("_v")
    obj = codec.is_object(v, F.col("raw"))
    kinds = parsed.select(*keep, "raw", "_v", F.inline(F.array(F.struct(obj.alias("_obj"), *codec.member_kinds(v)))))
    values, bad = codec.typed_members(v)
    staged = kinds.select(*keep, "raw", "_obj",
                          *[F.when(F.col("_obj"), c).alias(n) for c, n in zip(values, PAPER_COLUMNS)],
                          (F.col("_obj") & bad).alias("_bad"))
    key = F.col("key")
    reason = (F.when(F.col("raw").isNull(), F.lit(NULL_VALUE))
              .when(~F.col("_obj"), F.lit(BAD_JSON))
              .when(F.col("_bad"), F.lit(BAD_FIELD))
              .when(key.isNull() | (key == ""), F.lit(NO_KEY)))
    corrupt = F.col("raw").isNotNull() & (~F.col("_obj") | F.col("_bad"))
    return staged.select(*keep, "raw", *PAPER_COLUMNS, corrupt.alias("corrupt"), reason.alias("reason"))


def accepted(decoded: DataFrame) -> DataFrame:
    """Decoded messages that can be applied: no reject reason."""
    return decoded.where(F.col("reason").isNull())


def repair(rejects: DataFrame, keep: list[str]) -> DataFrame:
    """Rejected messages with their 14 record fields repaired, all null where ``lost`` is true.

    ``rejects`` has the decoded text ``raw`` and ``message_key``, the key that the broker had.
    """
    parsed = rejects.select(*keep, "raw", "message_key", F.inline(F.array(F.struct(codec.parse(F.col("raw")).alias("_v")))))
    v = F.col("_v")
    kinds = parsed.select(*keep, "raw", "message_key", "_v", F.inline(F.array(F.struct(
        codec.is_object(v, F.col("raw")).alias("_obj"), *codec.member_kinds(v)))))
    values, bad = codec.repaired_members(v, F.col("message_key").cast("string"))
    mended = kinds.select(*keep, F.inline(F.array(F.struct(*values, (~F.coalesce("_obj", F.lit(False)) | bad).alias("lost")))))
    return mended.select(*keep, *[F.when(~F.col("lost"), F.col(c)).alias(c) for c in PAPER_COLUMNS], "lost")
