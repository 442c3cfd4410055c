"""Batch jobs that move data between layers, and the pipelines that orchestrate them."""
