"""Batch jobs that write tables.

Each job reads the lake at ``lake_dir`` and writes under ``target``, which may be the same lake. Without a
target, it writes to a new directory under ``spark.checkpoint.dir``, so trial runs leave the lake unchanged.
"""
