"""Structured Streaming jobs.

Each job stores its checkpoint and outputs in one directory. Restarting with the same directory
resumes the job without losing or duplicating rows. With a trigger ``interval`` (seconds), a job
runs indefinitely. Without one, it processes the available data and stops.
"""
