"""Structured Streaming jobs that update tables incrementally as files arrive.

Each job stores its progress and state in a checkpoint directory and writes every micro-batch under its batch ID. It
resumes from the checkpoint after a stop or crash. Writes are idempotent: a retried batch replaces only its own output.
"""
