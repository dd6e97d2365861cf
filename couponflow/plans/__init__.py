"""Jobs: each reads the landed tables from a data folder and returns a DataFrame.

Every job has the signature ``job(spark, data_dir) -> DataFrame``.  Jobs that
also write files (typed tables, quarantines, models, prediction files) write
under :func:`couponflow.session.output_dir`.
"""
