"""Bulk deletes. Each delete publishes new table versions and never modifies its input tables."""
