"""End-to-end jobs and reports, grouped by domain.

Each subpackage exports its *queries*: functions of ``(spark, data_dir)`` that read tables from a data
directory and return a DataFrame. Queries that write results also take an ``output`` directory. Each query
has a corresponding transformation that accepts your own DataFrames and, where the result can be expressed
in SQL, a reference ``.sql`` file that the tests compare it with.
"""
