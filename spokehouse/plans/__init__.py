"""Batch jobs that load the warehouse. Each is safe to rerun after an interruption."""
