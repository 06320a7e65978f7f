"""Streaming jobs that incrementally update tables as files arrive in a watched directory.

Each job checkpoints its progress and can be stopped and restarted at any time. Writes are idempotent,
so replaying a batch never loses or duplicates rows.
"""
