"""Structured Streaming jobs that incrementally update result tables.

Late data is always processed, so no job drops rows at a watermark. Job state is stored in Parquet,
partitioned by date, and each micro-batch reads only the partitions it affects.
"""
