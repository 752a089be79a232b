"""Batch jobs that load and maintain the warehouse. Each is safe to rerun after a failure."""
