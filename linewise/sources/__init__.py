"""Feed readers and writers: Parquet tables, CSV directories, ZIP archives and the stores that jobs maintain."""
