"""Jobs over a data folder.

Each query job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` (``<data_dir>/<table>.parquet``) and returns a DataFrame; model
jobs also take ``settings``, and ``ingest_text_files`` reads raw text files
into a folder of the caller's choice. Jobs
that write (tables, models, reports) write below the session's shared
checkpoint folder, keyed by the input files, so reruns over the same input
reuse finished work.
"""
