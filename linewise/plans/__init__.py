"""Ready-made jobs. Each takes a session and a data folder and returns its result as a DataFrame.

Jobs that write tables also take ``output_dir``; without it they write to a new folder below the
cluster's shared one. Modules named ``*_sql`` state the same results in plain DuckDB SQL, as an
independent specification that the tests hold the jobs to.
"""
