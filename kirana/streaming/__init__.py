"""Structured Streaming versions of the daily load.

The daily transaction files are read as a file stream; every query keeps its
progress in a checkpoint folder, so a restart resumes where the last committed
micro-batch ended.
"""
