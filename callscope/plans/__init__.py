"""Runnable jobs: each reads the tables under a root folder and returns a DataFrame.

Every job takes ``(spark, root)`` plus keyword parameters; the defaults of
parameters that depend on the data (a day, an as-of time) are derived from the
tables by Spark, see ``callscope.plans.params``.
"""
