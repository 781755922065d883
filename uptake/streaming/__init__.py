"""Structured Streaming jobs.

Each job stores its tables and checkpoint in one folder. When restarted on that folder, it resumes
without losing or duplicating rows. No job sets a watermark, so late data is never dropped.
Duplicates are detected by key lookups against the job's own tables, so Spark's streaming state
does not grow with the number of rows.
"""
