"""cardscope: card-payment acceptance and chargeback analytics on Spark.

The package turns two raw processor reports (acceptance and chargebacks) and a
calendar into cleaned staging tables, an enriched transaction table, curated
reporting tables and data-quality results, and runs the exploratory analyses
(profiling, statistics, outliers, time, country, currency and chargeback
studies) as distributed DataFrame jobs.

Layout:

- ``sources``    readers and writers for the reports, the calendar and tables
- ``functions``  Column expressions (cleanup, FX conversion, buckets, dates)
- ``operators``  reusable DataFrame operators (joins, aggregates, ranks,
                 quality checks, profiling, statistics, outliers)
- ``plans``      the models and analyses built from those operators
- ``streaming``  incremental staging and daily upserts with Structured Streaming
- ``jobs``       one runnable job per report table, taking (spark, tables_dir)
"""

__version__ = "0.1.0"
