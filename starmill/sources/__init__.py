"""Data access for the raw sources and warehouse storage."""
