"""Built-in analyses over a folder of Parquet tables. Each takes `(spark, folder)`."""
