"""latelake: a Spark lakehouse for ride events that arrive late, twice and out of order.

Deliveries land in Bronze by arrival date, are deduplicated and re-filed by
event date in Silver, compacted, and modelled as Gold daily metrics and a trip
fact table that feed the reports.  Every step is a DataFrame plan; the
modules are:

- ``functions``: column expressions (hashing, strict time parsing, payload
  fields, exact money sums and rounding).
- ``sources``: readers and writers (event queue JSON lines, zone CSV,
  manifest, lineage, file listings and Parquet footers).
- ``operators``: DataFrame -> DataFrame transforms (dedup, filters, replay,
  event-log expansion, sampling, metrics, facts, reports, quality checks).
- ``plans``: whole jobs over a folder of tables (Bronze, Silver, Gold,
  compaction, merges, end-to-end runs).
- ``streaming``: Structured Streaming versions of ingest, dedup and merge.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
