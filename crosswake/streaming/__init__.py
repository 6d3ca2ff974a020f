"""Structured Streaming jobs.

Each job takes a stream and an output folder, and returns unstarted writers so that the caller can choose the
trigger. Results and checkpoints are stored under that folder; a job restarted on it resumes from its checkpoints.
"""
