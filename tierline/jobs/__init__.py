"""Runnable jobs: each reads the warehouse tables from a folder and returns a DataFrame.

Every job takes ``(spark, folder)``, where ``folder`` holds one Parquet file per
input table, and uses the warehouse's natural run time unless told otherwise.
"""

import datetime as dt

# The run time the warehouse's loads were cut at.
RUN_TIME = dt.datetime(2024, 7, 1, 12, 0, 0)
