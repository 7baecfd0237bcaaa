"""Whole jobs over a folder of tables (see ``assistlog.sources.LogTables``).

Each function takes ``(spark, data_dir)`` plus keyword parameters with the defaults of
the saved reports (``ReportParams``) and returns a lazy DataFrame; jobs that write (the
archive run, the labelling run, the refresh) also take their target paths.
"""
