"""Batch jobs that chain operators and store their results. Each can be rerun after an interruption."""
