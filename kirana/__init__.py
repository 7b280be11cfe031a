"""kirana: a retail sales lakehouse on Apache Spark.

Consolidates the sales data of two grocery chains (an acquirer and the company it
bought) into one star schema and serves revenue, store, product, loyalty and payment
reports.  Every transform is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL built-ins, so Catalyst plans, prunes and pushes down the whole job.

Layers:

* ``kirana.sources``   raw readers, schema checks, lineage stamping, table storage
* ``kirana.functions`` column expressions (names, title case, money, calendar)
* ``kirana.operators`` conform/dedup, quality gates, upserts, dimensions, facts,
                       the star join, KPI tables, reports and analyses
* ``kirana.plans``     whole jobs: the sales model over a raw folder, backfill and
                       the daily refresh, and one function per named report
* ``kirana.streaming`` Structured Streaming versions of the daily load
"""

__version__ = "0.1.0"
