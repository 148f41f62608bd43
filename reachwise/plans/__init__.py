"""Runnable jobs over a folder of source tables.

Every job takes ``(spark, data_dir)`` plus keyword parameters with the
defaults a scheduled run uses, reads the raw tables it needs from
``data_dir`` and returns its result as a DataFrame (writing stage tables or
files on the way where the job's purpose is to store them).
"""
