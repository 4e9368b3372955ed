"""Jobs of ``(spark, data_dir)``: read the input tables and run a report."""
