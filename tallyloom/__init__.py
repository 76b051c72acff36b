"""tallyloom: weighted survey-microdata analytics on Spark.

Ingest fixed-width extracts with their codebooks, profile and validate the
person table, and answer labour-market and household questions with
weighted estimators, all as DataFrame plans that Spark optimises and runs.
"""

__version__ = "0.1.0"
