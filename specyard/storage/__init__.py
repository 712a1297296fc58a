"""Shared storage utilities for scratch space and atomically replaced outputs."""
