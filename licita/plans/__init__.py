"""Jobs: each reads tables from a folder and returns the result as a DataFrame.

Every job takes `(spark, folder)` first, reads `<folder>/<table>.parquet` with a
declared schema, and takes its parameters as keyword arguments with defaults.
Jobs that store results take the target location as an argument too.
"""
