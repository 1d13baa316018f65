"""Data quality audits for inventory issues that silently produce incorrect exports and pulls."""
