"""Column expressions shared by all jobs (built-in Spark functions only)."""

from starhouse.functions import columns

__all__ = ["columns"]
