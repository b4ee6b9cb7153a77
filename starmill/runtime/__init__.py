"""Cluster runtime utilities: session setup, shared storage, staging and parallel execution."""
