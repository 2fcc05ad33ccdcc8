"""End-to-end jobs over the passenger, manifest and model-run tables.

Each job takes ``(spark, root)`` with ``root`` the folder of Parquet tables and
returns a DataFrame; jobs that produce tables also write them under the work folder
(``spark.checkpoint.dir``).
"""
