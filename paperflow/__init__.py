"""paperflow: batch and streaming analytics over preprint metadata on Apache Spark.

The package turns landed feed pages, feed entries and topic messages into enriched
paper records, keeps a keyed paper table, answers search and paging requests, and
computes windowed paper counts and page-length metrics per subject.

Layout:

* ``functions``  -- ``Column -> Column`` expressions (ids, dates, page counts,
  categories, keywords, JSON codecs).  They work unchanged on batch and streaming
  DataFrames and never leave the JVM.
* ``sources``    -- readers for the landed tables, Atom feed pages and topic messages.
* ``operators``  -- ``DataFrame -> DataFrame`` building blocks (enrichment, latest
  row per key, window metrics, search, top-k, sketches, graph and similarity jobs).
* ``streaming``  -- Structured Streaming jobs with checkpoints and sinks.
* ``plans``      -- one function per published query, each taking
  ``(spark, folder)`` and returning a DataFrame.
"""

__version__ = "0.1.0"
