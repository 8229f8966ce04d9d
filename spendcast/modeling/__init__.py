"""Boosted-tree models of 90-day spend and purchase probability (MLlib)."""
