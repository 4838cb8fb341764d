"""Jobs and named queries. Every public function here takes ``(spark, data_dir)`` or
explicit locations, reads the stored tables and returns a DataFrame."""
