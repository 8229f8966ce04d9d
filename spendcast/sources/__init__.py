"""Readers for the purchase tables and raw purchase-log text."""
