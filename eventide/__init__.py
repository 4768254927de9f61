"""eventide: event-time analytics for clickstream, access-log, sign-in and order feeds on Spark.

The package is organised by layer:

* ``sources``   - typed readers for the four raw feeds, batch and streaming.
* ``functions`` - column expressions: event time, strict parsing, report text.
* ``operators`` - reusable DataFrame transformations: sliding windows, top N,
  sequence matching, lateness, approximate counts.
* ``plans``     - the batch analyses and jobs built from the operators.
* ``streaming`` - the same analyses as checkpointed Structured Streaming jobs.
"""

__version__ = "0.1.0"
