"""vaultflow: a Spark-native retail-banking lakehouse.

Raw copies of ten relational tables are cleaned into one-row-per-key silver
tables by declarative data-quality rules, then summarised into gold reports.
Everything is expressed with the DataFrame API so that Catalyst plans it and
the work runs on the executors.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
