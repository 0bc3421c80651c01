"""Shared file system utilities: paths, scratch space and idempotent writes."""
