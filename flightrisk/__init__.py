"""Spark-native analytics for flight-delay risk and passenger compensation.

The package turns delivered flight records into a clean, labelled table of
compensable delays (arrival at least 180 minutes late), derives calendar,
distance and historical-rate features, profiles delay patterns, trains and
evaluates rare-event classifiers with Spark ML, and turns delay probabilities
into the expected value of buying a ticket to claim compensation.

Every operator takes and returns a ``pyspark.sql.DataFrame`` and stays lazy;
only sinks, model fitting and a few small planning decisions run jobs.
"""

__version__ = "0.1.0"
