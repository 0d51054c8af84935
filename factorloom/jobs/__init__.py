"""Batch jobs. Each applies operators to its input and publishes the output as one version."""
