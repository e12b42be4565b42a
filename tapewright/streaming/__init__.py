"""Structured Streaming jobs.

Each job takes a stream and a folder, stores its checkpoint and tables in that folder, and returns
the running query. Restarting with the same folder resumes the job without data loss or duplicates.
"""
