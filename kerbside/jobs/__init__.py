"""Batch jobs that write to the lake or the warehouse. Each is safe to rerun after an interruption."""
