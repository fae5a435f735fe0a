"""Streaming jobs: each ``start_*`` function streams a source and updates an output directory.

A job restarted with the same output directory resumes where it stopped. The accompanying report
functions take ``(spark, data_dir)``, replay a table from the data directory through a job and
return the job's stored output.
"""
