"""Time-window metrics per main-category label.

Counts and mean page counts per epoch-aligned window and label.  The same
definitions feed the batch queries and the streaming jobs; only the streaming side
adds watermarks.  A window/label group is a partial aggregate, so a hot label is
combined on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABEL = "human_readable_main_category"
WINDOW = "10 seconds"


def window_counts(rows: DataFrame, time_col: str = "timestamp", size: str = WINDOW,
                  slide: str | None = None) -> DataFrame:
    """Rows per window and label: (window_start, window_end, label, count)."""
    win = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    return (rows.groupBy(win.alias("window"), F.col(LABEL))
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    LABEL, "count"))


def positive_pages(rows: DataFrame) -> DataFrame:
    """Rows with a known positive page count; the average ignores the rest."""
    return rows.where(F.col("page_num") > 0)


def window_avg_pages(rows: DataFrame, time_col: str = "timestamp", size: str = WINDOW) -> DataFrame:
    """Mean positive page count per window and label: (window_start, window_end, label, avg_pages)."""
    return (positive_pages(rows).groupBy(F.window(time_col, size).alias("window"), F.col(LABEL))
            .agg(F.avg("page_num").alias("avg_pages"))
            .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    LABEL, "avg_pages"))


def union_metrics(counts: DataFrame, averages: DataFrame) -> DataFrame:
    """Both metric tables as one, each row holding one metric and a null for the other."""
    c = counts.select("window_start", "window_end", LABEL, F.lit("count").alias("metric"),
                      F.col("count").cast("bigint").alias("count"), F.lit(None).cast("double").alias("avg_pages"))
    a = averages.select("window_start", "window_end", LABEL, F.lit("avg_pages").alias("metric"),
                        F.lit(None).cast("bigint").alias("count"), F.col("avg_pages").cast("double").alias("avg_pages"))
    return c.unionByName(a)
