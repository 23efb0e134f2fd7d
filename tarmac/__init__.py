"""tarmac: flight-delay risk analytics on Spark.

The package cleans monthly delay statistics, single flight records and airport
weather observations, summarises them by carrier, airport and month, trains
delay classifiers with Spark ML, and blends model output with historical,
flight-record and weather evidence into an explained risk score for whole
tables or streams of scenarios.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so Catalyst can prune, push down and fuse the work.
"""

__version__ = "0.1.0"
