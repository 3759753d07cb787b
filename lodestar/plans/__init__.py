"""End-to-end jobs. Each public function of ``(spark, tables_dir)`` reads the raw
tables from ``tables_dir`` (one ``NAME.parquet`` dataset per table) and returns
its result as a DataFrame; jobs with outputs also write them."""
