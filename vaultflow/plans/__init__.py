"""Jobs over the raw layer.

``silver`` cleans raw tables into one-row-per-key tables, ``gold`` publishes
summaries, ``reports``, ``quality``, ``entities`` and ``approx`` answer
questions over current rows, ``incremental`` merges new raw rows, ``models``
trains and applies Spark ML scorers, ``layers`` chains ingest, silver and
gold, ``snapshot`` publishes bucketed current rows and ``steps`` runs single
pipeline steps on their own.
"""
