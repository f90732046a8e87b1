"""The jobs, by subject.

A job is a function of a session and the folder of source tables that returns its result as a DataFrame.
One that writes also takes `warehouse_dir`; without it, it writes to a new scratch folder. The logic
itself is in plain functions of DataFrames next to the job. Each package's `equivalent_sql` module states
the same results in DuckDB's SQL, and the tests hold the jobs to it.
"""
