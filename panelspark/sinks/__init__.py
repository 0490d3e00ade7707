"""Writers that run on executors: workbooks and Stata files, written atomically per file."""
