"""logsift: security-log ingest, normalization, routing and storage on Spark.

The library turns raw shell-history, audit and journal lines into typed
events, classifies them, derives message topics, encodes them as JSON or
line protocol, and stores or streams them -- all as DataFrame transforms
built from Spark's own expressions, so the same code serves a batch archive
and a live stream.
"""

__version__ = "0.1.0"
