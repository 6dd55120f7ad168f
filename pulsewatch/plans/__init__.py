"""Jobs: each function takes ``(spark, root)`` with ``root`` the folder of the
stored tables, and returns the job's result as a DataFrame."""
