"""Jobs and queries over a folder of tables: each takes ``(spark, base_dir)``.

``base_dir`` holds the tables as ``<name>.parquet``: ``txn_records`` (typed
ledger rows), ``wire_feed`` (feed lines), ``ledger_lines`` (statement files,
one row per physical line) and ``report_files`` (published snapshot lines).
"""
