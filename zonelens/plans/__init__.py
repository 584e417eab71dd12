"""Batch jobs. Each takes `(spark, data_dir)`, reads the input tables from `data_dir` and returns its result.

Jobs that write output also take `out_dir`. Rerunning a job with the same `out_dir` resumes or overwrites
its previous output. If `out_dir` is omitted, a new directory is created under `spark.checkpoint.dir`.
"""
