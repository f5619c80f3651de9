"""Built-in queries over a folder containing the standard tables.

Every query takes ``(spark, folder)`` and returns a DataFrame. Queries that run a job write to
a new subfolder of the shared folder. Where a result can be expressed in SQL, a ``*_SQL`` constant
next to the query provides a DuckDB reference implementation, written for clarity rather than
scale. The tests compare the two results.
"""
