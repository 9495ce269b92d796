"""Entry points for every job and report, each taking a SparkSession and the folder of input tables.

Queries that write output use a new directory under the cluster's shared folder and return the written data. To set
the output location, call the jobs in `crawlrisk.plans` and `crawlrisk.streaming` directly.

A companion `<module>_sql.py` provides DuckDB reference implementations of the queries that can be expressed in SQL.
These share no logic with the library, and the tests compare the results of the two.
"""
