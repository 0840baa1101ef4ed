"""roadflow: road-traffic sensor analytics on Spark.

Readings from road measuring stations arrive as keyed JSON messages on a topic
(or as landed copies of one).  roadflow decodes and cleans them, aggregates
speeds per station over sliding event-time windows, labels each window's
congestion level, joins windows to station coordinates and serves snapshot,
map and reporting queries, in batch and in Structured Streaming.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst plans, prunes and pushes filters through all of it.

Layout:

* ``roadflow.functions`` - column expressions (decoding, time parsing, labels).
* ``roadflow.sources``   - landed tables, message topics and stored tables.
* ``roadflow.operators`` - batch operators over readings, windows and stations.
* ``roadflow.streaming`` - Structured Streaming jobs with checkpoints.
* ``roadflow.plans``     - named end-to-end queries and command-line jobs.
"""

__version__ = "0.1.0"
