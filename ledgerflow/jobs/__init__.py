"""Runnable jobs over a folder of tables.

Each function takes ``(spark, folder)``: ``folder`` holds one Parquet dataset
per table (the operational sources, their bronze copies, the saved cursors and
the load audit log).  Read-only jobs return a lazy DataFrame.  Jobs that load or
publish open a fresh warehouse under the session's shared checkpoint folder,
attach the folder's bronze tables to it without copying, do their writes there,
and return what the job produced.
"""
