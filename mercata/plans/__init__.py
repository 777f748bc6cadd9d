"""Reports and jobs: each report is a function from DataFrames and run
parameters to a DataFrame; each ``run_*`` function loads its inputs from a
folder of Parquet tables and calls the report."""
