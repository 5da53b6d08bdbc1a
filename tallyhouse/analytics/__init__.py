"""The sales fact table and the reports built on it."""
