"""Structured Streaming versions of the batch loads.

These jobs accept arbitrarily late data, so they use no watermark. Their state is stored in
warehouse tables on shared storage, and each micro-batch writes only its changes.
"""
