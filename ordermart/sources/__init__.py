"""Schemas, readers and writers at the edges of the jobs."""
