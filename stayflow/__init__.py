"""stayflow: hospital activity analytics on Spark.

Rolls episode-level hospital records up into one row per stay, answers
cohort questions at stay or episode grain, audits data quality and patient
identifiers, and keeps the stay table current from a change feed.
"""

__version__ = "0.1.0"
