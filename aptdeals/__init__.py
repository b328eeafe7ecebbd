"""Apartment sale records as Spark jobs.

The package turns district-and-month XML responses of the public apartment
sale report service into a typed, partitioned Parquet store and serves the
marts a price dashboard reads: per-trade unit prices, monthly district
summaries, price rankings, trends, KPIs and audit reports.

Layout:
  functions/  column expressions shared by every job (parsing, rounding, labels)
  sources/    table readers with explicit schemas, XML parsing, HTTP fetching
  operators/  DataFrame -> DataFrame transformations (clean, marts, reports, audits)
  plans/      jobs that write: the stored table, loads, refreshes, published marts
  streaming/  Structured Streaming versions of the load and parse jobs
  jobs.py     one function per named query taking (spark, data_dir)
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
