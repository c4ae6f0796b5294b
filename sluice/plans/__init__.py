"""End-to-end jobs over the raw feeds. Each job takes ``(spark, data_dir)``, where
``data_dir`` holds one Parquet dataset per feed, and returns a DataFrame."""
