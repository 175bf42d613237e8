"""Analysis jobs. Each query function takes ``(spark, root)``, where ``root`` is a folder
of Parquet tables, and returns a lazy DataFrame. Functions ending in ``_of`` take the
input DataFrames instead, so the same logic runs on any source (JSON logs, a stream
micro-batch, a test frame).
"""
