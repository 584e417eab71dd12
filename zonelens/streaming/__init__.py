"""Streaming jobs. Each takes `(spark, data_dir, out_dir)`, processes all available input and returns its table.

Rerunning a job with the same `out_dir` processes only the files added since the last run. Observations can arrive
days late and must not be dropped, so no job sets a watermark.
"""
