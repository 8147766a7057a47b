"""Structured Streaming jobs that incrementally update tables as Parquet files arrive in an inbox folder.

Each job reads `<inbox>/<table>.parquet` and writes its tables and checkpoint to the `target` store.
By default it processes all available files and then stops; the next run with the same target resumes
from the checkpoint. Survey records have no event time, so there are no watermarks and no rows are dropped as late.
"""
