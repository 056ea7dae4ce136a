"""tidemark: analytics for large collections of periodic economic time series on Apache Spark.

The library turns raw, dirty source tables (tab-separated observation files, a series
catalog, code lookups, population documents, directory listings and a download audit
log) into layered tables: cleaned silver tables, enriched gold facts and metrics,
statistical baselines and anomaly scores, and dashboard-ready serving tables.  Every
step is a lazy ``DataFrame -> DataFrame`` operator built from Spark's own functions,
so Catalyst plans, prunes and pushes down across the whole chain.

Subpackages:

* ``tidemark.functions`` - column expressions (parsing, periods, movement and scoring).
* ``tidemark.sources``   - readers and writers (raw tables, delimited files, JSON
  envelopes, listing pages, layer store, audit table).
* ``tidemark.operators`` - DataFrame operators (cleaning, enrichment, metrics,
  anomalies, serving, quality checks, ingestion bookkeeping, approximate statistics).
* ``tidemark.plans``     - the named datasets and the jobs that build and store them.
* ``tidemark.streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
