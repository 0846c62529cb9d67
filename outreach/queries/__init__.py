"""Entry points that run each job and report against a directory of input tables.

Each takes `(spark, data_dir, run)` and returns a DataFrame. The optional `run` sets the settings,
run date and output location. `python -m outreach list` lists all queries. Where a result can be
expressed in SQL, the matching `*_sql` module has a DuckDB reference query as an independent check.
"""
