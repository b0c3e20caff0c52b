"""Streaming versions of the jobs, kept current in keyed changelog tables."""
