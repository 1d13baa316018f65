"""Inventory maintenance jobs: checkout, repair, patient merge, consolidation and handover."""
