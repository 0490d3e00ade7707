"""End-to-end jobs. Each ``run_*`` function takes (spark, data_dir) and returns a DataFrame."""
