"""The lake's jobs: one function per report or table.

Each module has plain DataFrame functions (inputs in, result out, parameters as
arguments) and ``run_*`` functions that read the inputs from a folder of Parquet
tables (``<base>/<table>.parquet``) and apply the job's standard parameters.
"""
