"""Jobs: each reads the raw tables from a base folder and runs one operator.

Every job has the signature ``job(spark, base, **params) -> DataFrame`` so that it can
be scheduled, tested and timed the same way.
"""
