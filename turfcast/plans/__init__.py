"""Predefined jobs, grouped by topic. Each is a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` contains the input tables as ``<table>.parquet``. A job that stores or exports data writes
to a new folder under ``spark.checkpoint.dir`` and returns the data read back from it. For custom
folders and settings, call the underlying operators, stores and models directly.

Where a job can be expressed in SQL, an adjacent ``<job>.sql`` is the reference query it is tested against.
"""
