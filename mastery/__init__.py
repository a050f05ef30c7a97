"""Spark-native analytics for exam-preparation learning logs.

The package turns raw answer and drill requests into a star schema and computes, for every
learner at once, topic accuracy and timing stability, expected exam scores, weekly trends,
variance tests across topics and exam-day forecasts.

Layout:

- ``sources``    declared-schema readers, table writers and dimension builders
- ``functions``  column helpers: rounding, JSON payload tests, distribution tails
- ``operators``  DataFrame -> DataFrame operators (ingest, mart, views, statistics, reports)
- ``plans``      end-to-end jobs that read tables from a folder and compose operators
- ``streaming``  Structured Streaming jobs for continuous ingest and refresh
"""

__version__ = "0.1.0"
