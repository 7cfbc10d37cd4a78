"""Reading the inputs and publishing results: Parquet tables, CSV files, folders."""
