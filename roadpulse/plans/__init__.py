"""Runnable jobs.

Each job is a function ``job(spark, tables_dir, ...)`` that reads the stored
tables it needs from ``tables_dir`` and returns a DataFrame; jobs with a
sink also write, then return what they wrote, read back.  Next to a job, an
``*_SQL`` constant states the same result in portable SQL over the tables
registered as views, as an independent check.
"""
