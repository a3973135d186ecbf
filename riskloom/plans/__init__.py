"""Query plan utilities that bound resource usage: materialization, size-checked broadcasts and skew handling."""
