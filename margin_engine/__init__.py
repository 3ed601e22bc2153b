"""Contribution-margin costing on Spark.

The package turns raw exports of a coating shop (supplier documents, a
purchases ledger, plant workbooks decoded into a cell table, an item-month
activity export, an item master, monthly cost pools and control targets)
into an item-level contribution margin, allocating revenue and shared cost
pools to items in proportion to painted area, and reconciles the result
against control totals.

Layout:
  functions/  Column -> Column expressions (parsing, keys, classification)
  operators/  DataFrame -> DataFrame building blocks (cleaning, cells,
              allocation, quality checks, reports)
  sources/    readers and writers (tables, CSV dialects, workbooks)
  plans/      the jobs that compose operators into finished tables
  streaming/  incremental versions of the jobs on Structured Streaming
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
