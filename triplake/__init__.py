"""triplake: a layered trip-record lake on Apache Spark.

Monthly trip files of several fleets are landed unchanged in a raw layer, stamped into
one silver batch per file, conformed, filtered, deduplicated and upserted into a gold
table partitioned by fleet and pickup month, then analysed and checked.

Every step is a DataFrame transformation or a Spark job; Python never touches trip rows
except in the few per-partition helpers that copy files.

Sub-packages:

- ``functions``: column expressions (wall-clock time text, date parts, exact rounding,
  parsing of typed parameter lists).
- ``operators``: ``DataFrame -> DataFrame`` transforms, deduplication, upserts,
  analytics, data-quality reports and sketches.
- ``sources``: the trip tables, the download manifest and listing, landing, and the
  silver and gold stores.
- ``plans``: composite loads (silver, gold, reload, replay, compaction) and the
  end-to-end run, plus one job per named query taking ``(spark, tables_dir)``.
- ``streaming``: Structured Streaming versions of the loads and the running reports.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
