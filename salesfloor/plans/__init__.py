"""The jobs, as lazy ``DataFrame -> DataFrame`` functions.

``plans.jobs`` wraps each of them in a ``(spark, tables_dir)`` function that
reads the inputs from a folder of tables.
"""
