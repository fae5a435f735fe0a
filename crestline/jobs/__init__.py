"""Batch jobs: each ``run_*`` function reads a source and writes to an output directory.

The accompanying report functions take ``(spark, data_dir)``, run a job on a table in the data
directory with a new output directory in shared storage, and return its result.
"""
