"""Pulls: lists of specimens to fetch from storage, for requests or for a cohort."""
