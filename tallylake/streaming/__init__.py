"""Structured Streaming jobs.

Each job stores its tables and checkpoints under ``target``. When restarted with the same target, it resumes
from its checkpoint without data loss or duplicates.
"""
