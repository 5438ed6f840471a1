"""acctflow: tenant-account analytics and reverse ETL on Spark.

The package rolls daily product-usage facts up to one latest-state row per
tenant, validates those rows against the CRM account schema, merges them into
an ``accounts`` table without letting NULL erase stored values, links new
accounts to CRM companies and contacts, and packages every change as request
batches of at most 100 items.  Every step is a DataFrame transform, so Spark
plans, partitions and retries the work.

Layout:

* ``acctflow.sources``   table schemas, readers and writers
* ``acctflow.functions`` column expressions (tenant keys, dates, wire formats)
* ``acctflow.operators`` DataFrame -> DataFrame building blocks
* ``acctflow.plans``     end-to-end jobs (daily sync, backfill, replay, ...)
* ``acctflow.streaming`` incremental versions of the snapshot and monitors
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
