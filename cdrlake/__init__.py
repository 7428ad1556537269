"""Call-detail-record analytics on Spark.

The package turns raw station deliveries (one CSV file per station and hour,
or merged per day) into typed call records, loads them into a partitioned
columnar table, and computes billing, traffic and quality reports on them.

Layout:

* ``functions`` - column expressions: file-name time, field parsing, periods.
* ``sources``   - readers and writers: the delivery log, CSV stores, the
  partitioned warehouse table, report files and the reporting database.
* ``operators`` - DataFrame-to-DataFrame building blocks (reports, ranking,
  rating, sketches, graph algorithms, quality checks).
* ``plans``     - named jobs that read a data folder and return a report.
* ``streaming`` - Structured Streaming ingest and continuously updated reports.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
