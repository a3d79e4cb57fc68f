"""Runnable jobs: each takes (spark, data_dir) and returns its result DataFrame.

``data_dir`` holds one Parquet file per table (``hits.parquet``,
``particles.parquet``, ...).  Jobs that leave tables behind write them under
the session's output folder (see :mod:`tracksmith.session`).
"""
