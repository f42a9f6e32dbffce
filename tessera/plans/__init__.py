"""The named jobs.  Each public job is a function of (spark, data_dir) returning a DataFrame;
``data_dir`` holds one parquet file per table (``pings.parquet``, ``census.parquet``, ...)."""
