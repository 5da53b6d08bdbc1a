"""Reusable, skew-tolerant DataFrame transformations. None requires all rows for a key in a single task."""
