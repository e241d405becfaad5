"""Reports over a dataset folder: one ``(spark, data_dir)`` function each.

Each function reads the stored tables it needs from ``data_dir`` and returns
the report as a DataFrame. Functions that must also write something (a
quarantine, a merged table, a model) write it below the session's shared
folder (``spark.checkpoint.dir``) unless a path is passed.
"""
