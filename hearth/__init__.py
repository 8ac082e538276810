"""hearth: Spark jobs for real-time order and delivery analytics of a delivery kitchen.

The package turns raw topic dumps (orders, kitchen statuses, tracker pings and
product change capture) into typed tables and answers operational questions
over them.  Everything is expressed with DataFrames and Spark SQL so that
Catalyst plans the work; nothing is collected to the driver.

Layout:

* ``hearth.functions``  column expressions (time parsing, item arithmetic, geodesy)
* ``hearth.sources``    topic reads, JSON decoding with quarantine, change capture, files, sinks
* ``hearth.operators``  DataFrame -> DataFrame building blocks (joins, upserts, reports)
* ``hearth.plans``      complete jobs that read a folder of feed tables and return a result
* ``hearth.streaming``  Structured Streaming versions of the ingest and window jobs
"""

__all__ = ["session"]
