"""keyloom: keyed-record jobs on Apache Spark.

The library ingests delimited text and JSON messages, filters, routes and
merges records, computes global, per-key and user-defined aggregates,
co-groups datasets, batches rows within time windows and cuts timed per-key
panes, in batch and in Structured Streaming.

Layout:

* ``sources``   -- table scans, text and record readers, message streams, sinks
* ``functions`` -- column expressions: parsing rules, token counts, rendering
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``plans``     -- end-to-end batch jobs and reports over the input tables
* ``streaming`` -- restartable Structured Streaming jobs
"""

__version__ = "0.1.0"
