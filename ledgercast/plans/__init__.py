"""Batch jobs that chain operators from inputs to a workspace. Each job is safe to rerun after a failure."""
