"""Batch jobs. Each takes its storage locations from the caller and is safe to rerun after a failure."""
