"""Job entry points. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that accept `out_dir` also publish tables there. The `.sql` file named after each job is a
DuckDB reference query used to validate its result independently.
"""
