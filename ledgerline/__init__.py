"""ledgerline: a Spark job library that turns raw course-sales exports and
monthly student-engagement records into an audited, masked sales fact table.

Modules:

* ``ledgerline.functions`` - column expressions that standardize one value per
  row (taxpayer ids, postal codes, dates, money, metrics, service payloads).
* ``ledgerline.sources`` - readers and writers: raw tables, delimited exports,
  the report CSV, and versioned tables published atomically.
* ``ledgerline.operators`` - DataFrame -> DataFrame steps: cleaning,
  de-duplication, joins, lookups, upsert, audits.
* ``ledgerline.plans`` - whole jobs over a folder of input tables.
* ``ledgerline.streaming`` - Structured Streaming forms of the daily job.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
