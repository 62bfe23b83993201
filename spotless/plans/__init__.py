"""End-to-end jobs over the ride-hailing tables.

Every job takes ``(spark, data_dir)``: the folder holding the raw tables as
``<name>.parquet``. Jobs that must write (exports, logs, checkpoints) write below
the shared folder named by ``spark.checkpoint.dir``.
"""
