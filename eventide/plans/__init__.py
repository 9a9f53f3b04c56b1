"""Named jobs.  Each takes ``(spark, data_dir)``, reads its input tables from
``data_dir`` and returns the result as a DataFrame (sink jobs return what they
wrote, read back)."""
