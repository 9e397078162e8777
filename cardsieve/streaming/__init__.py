"""Structured Streaming jobs that process files as they arrive in landing folders.

Each job can be stopped at any time and restarted without data loss or duplicates, and its result
does not depend on how the input is split into micro-batches.
"""
