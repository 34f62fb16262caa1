"""Batch jobs that publish tables to a warehouse directory. Each is safe to interrupt and rerun."""
