"""Named queries: each takes ``(spark, data_dir)``, runs a job or analysis and returns its result.

The run date and studio configuration are read from the Spark session (see :mod:`cohortflow.plans.settings`).
"""
