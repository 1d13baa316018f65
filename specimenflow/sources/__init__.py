"""Readers that load the inventory and job inputs from Parquet, CSV files and databases."""
