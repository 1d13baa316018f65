"""Imputation and forecasting models trained on the inventory.

The models are fitted by aggregating all rows with exact sums, so results are deterministic
regardless of how the input is partitioned.
"""
