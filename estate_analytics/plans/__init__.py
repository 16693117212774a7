"""Jobs over a tables folder: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds the inputs as ``<name>.parquet``: ``land_rows`` (parsed
city file rows), ``season_archives`` (landed ZIP files), ``csv_files``
(downloaded city files) and ``search_requests`` (logged searches).  Jobs that
write outputs put them in a fresh folder below the session's shared
checkpoint folder.  Next to each job is SQL (DuckDB dialect) stating its
result, where plain SQL over the same tables can; the tests compare the two.
"""
