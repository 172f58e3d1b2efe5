"""Structured Streaming jobs.

Every job reads files with a declared schema, keeps its progress in a
checkpoint folder (so a stopped job resumes where it left off), and writes
through ``foreachBatch`` into sinks that are idempotent per micro-batch, so a
replayed batch never counts twice.
"""
