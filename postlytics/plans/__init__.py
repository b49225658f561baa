"""Jobs: each function takes (spark, data_dir) and returns the job's DataFrame.

`data_dir` is a folder holding the input tables as `<name>.parquet`. Jobs that
save tables, write files or run streams put their output in a new run folder
below the shared folder (see `postlytics.session.shared_folder`).
"""
