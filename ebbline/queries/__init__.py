"""Ready-made queries over a data folder of Parquet tables; each takes a session and that folder.

Queries that write reports, tables or models also take an ``output_dir``. Without one, their files lie among
the cluster's intermediate results and last no longer than those. The modules ending in ``_sql`` state results a
second time in plain DuckDB SQL, as an independent check.
"""
