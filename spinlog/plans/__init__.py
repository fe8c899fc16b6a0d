"""Jobs: each reads the input tables of a folder and returns a DataFrame.

Functions here take ``(spark, data_dir)`` where ``data_dir`` holds
``listens.parquet``, ``new_listens.parquet`` and ``listen_messages.parquet``.
They set the session time zone to UTC, since dates, hours and minutes of
listens are defined in UTC.
"""
