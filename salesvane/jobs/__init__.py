"""Batch jobs that write tables and are safe to rerun after an interruption."""
