"""League batch jobs, organized by subject area.

Each module provides reusable functions over DataFrames or a database, plus job entry points that take
``(spark, data_dir)``, where ``data_dir`` contains the raw sources as Parquet. A ``.sql`` file next to a job holds
the equivalent reference query, which the tests use to validate the job's output.
"""
