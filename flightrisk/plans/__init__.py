"""Jobs over a folder of input tables.

Every job takes a ``SparkSession`` and the folder holding ``flights.parquet``,
``airports.parquet``, ``model_scores.parquet`` and ``claim_scenarios.parquet``,
and returns a DataFrame. Jobs that persist a stage table or report write a
new version into the session's table store.
"""
