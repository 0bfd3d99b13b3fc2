"""Column expressions used by the table and stream jobs (all JVM-side built-ins)."""

from creditlens.functions import columns

__all__ = ["columns"]
