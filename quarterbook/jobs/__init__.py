"""Batch jobs that write warehouse tables. Each is safe to rerun, even after an interruption."""
