"""Jobs over a folder of Parquet tables: each function takes ``(spark, data_dir, ...)``.

A job reads the tables it needs from ``data_dir`` (``<data_dir>/<table>.parquet``), runs the
operators and returns the result DataFrame. Jobs that also write files take an ``output`` folder;
when it is not given they write under a fresh folder of the session's shared work directory.
"""
