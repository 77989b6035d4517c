"""Structured Streaming jobs over the drop request and catalog change logs.

Each job stores its checkpoint and output tables in one ``job_dir``. When restarted with the same
directory, it resumes from the checkpoint without losing or double-counting rows.
"""
