"""eventide: log and event pipelines on Spark.

Ingest landed files, message topics and posted payloads; parse, tag and route
records; enrich them from static or changing dimensions; rank, count and window
them in batch or under Structured Streaming; and deliver the results to
partitioned files, tables and keyed stores.

Every operator is a plain function from DataFrame to DataFrame built from
Spark SQL expressions, so Catalyst plans it and whole-stage code generation
runs it.  Jobs in :mod:`eventide.plans` wire operators to named input tables.
"""

__version__ = "0.1.0"
