"""Runnable jobs: each takes (spark, root, **parameters) and returns a DataFrame.

``root`` is a folder holding one ``<table>.parquet`` per input table.  Jobs
that store results write them under ``out_dir`` (default: a fresh folder under
the session's shared checkpoint folder) and return the stored table.
"""
