"""Denormalized export of active specimens for downstream applications, and its output formats."""
