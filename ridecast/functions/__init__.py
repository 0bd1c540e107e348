"""Column expressions for batch and streaming DataFrames. None of them triggers a Spark job."""
