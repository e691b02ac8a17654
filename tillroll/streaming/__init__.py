"""Structured Streaming jobs. Each stores its checkpoint, state and outputs under one folder.

A job restarted with the same folder resumes from its checkpoint without losing or
duplicating rows.
"""
