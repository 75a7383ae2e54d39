"""landfall: load dated folders of Parquet deliveries into keyed tables, incrementally, on Spark.

A landing tree looks like ``<root>/[prefix/]<dated dir>/<schema dir>/<table dir>/<file>.parquet``.
The loader discovers files, reads each file's delivery date (its *vintage*) and destination from
the path, skips files that are too old or already recorded in the load log, keeps the allow-listed
columns, creates the target tables, merges rows by key (insert-only or latest-wins) and appends
one log row per loaded file.  Every step is a DataFrame plan; work is grouped per destination
table, never per file.
"""

from landfall.config import LoadConfig, TableSpec

__all__ = ["LoadConfig", "TableSpec"]
