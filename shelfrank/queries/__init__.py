"""Entry points for all jobs and reports: ``query(spark, data_dir)`` reads a folder of tables and returns a DataFrame.

Queries write only to a scratch store that lasts as long as the application, so ``data_dir`` is never
modified. To persist results, run the underlying job with your own store.

A module may have a companion with the suffix ``_sql``. It holds independent reference implementations in DuckDB
SQL, and the tests compare the results of the two.
"""
