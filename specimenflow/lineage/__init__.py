"""Hierarchy operations for specimen lineage and container nesting."""
