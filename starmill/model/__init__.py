"""Declarative models for warehouse tables and runs. This package does not read or write data."""
