"""fleetflow: a Spark pipeline for city taxi-trip data.

Trips arrive from a paged HTTP feed as raw JSON lines.  The package turns them
into a typed, deduplicated, partitioned trip table and a set of daily KPI
marts, with every step written as Spark DataFrame work so that it scales out:

* ``functions``  - column expressions: lenient parsing, the business key.
* ``operators``  - DataFrame -> DataFrame steps: staging, upsert, marts, audits.
* ``sources``    - readers and writers: API pages, raw layer, staging, trip
  table, marts, CSV export, JDBC.
* ``plans``      - runs that chain the steps: ingest, stage, load, marts,
  export, the whole refresh, and the jobs over a folder of feed tables.
* ``streaming``  - Structured Streaming forms of staging and loading.
"""

__all__ = ["settings"]
