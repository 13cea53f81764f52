"""eventide: event-time analytics of a shop's clickstream, access log, logins and orders on Spark.

The library is a set of ``DataFrame -> DataFrame`` functions built from Spark's own
operators (scans, projections, grouping, window functions, watermarks and stateful
streaming), plus jobs that read a folder of tables and answer one business question each:

* which items, categories, users, URLs or IPs are hottest in sliding windows;
* which users or addresses show bursts or sequences of failed logins;
* which orders were paid in time and which timed out.

Subpackages:

``functions``  column expressions: strict line parsing, time arithmetic, report text.
``sources``    table, text-line and message-topic readers and writers.
``operators``  reusable relational operators: ingest, sliding counts, top-N, event patterns.
``plans``      the jobs themselves, one function per question, reading a folder of tables.
``streaming``  the same jobs on Structured Streaming, with checkpoints and exactly-once sinks.
"""

__version__ = "0.1.0"
