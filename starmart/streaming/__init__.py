"""Structured Streaming jobs over the landing stream and the order stream.

Sources are folders to which an upstream lander appends Parquet files of
landed lines ``(path, line_no, landed_at, line)`` or of shop orders.  Every job
takes its checkpoint folder from the caller (a shared folder on a cluster), so
a stopped job resumes where it left off.
"""
