"""Server-metric collection and alerting on Spark.

The package turns a captured change feed of a ``metric`` table into
per-metric sample topics, archives memory samples in a keyed store, and
raises three kinds of alerts: CPU spikes per host, the high and low memory
value per event-time window, and green/amber/red grades against thresholds
that change over time.

Every operator is a ``DataFrame -> DataFrame`` function that Catalyst can
optimise; the streaming jobs in :mod:`hostpulse.streaming` reuse the same
functions inside Structured Streaming queries.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
