"""Jobs: each reads the stored tables under one folder and returns a DataFrame.

A job function takes ``(spark, tables_dir, **parameters)``; parameters have
the defaults a scheduled run uses.  SQL constants next to a job state the
same result in plain SQL over the tables, and serve as its test oracle.
"""
