"""Atomic writers that are safe to rerun."""
