"""Readers for the order feed, its manifest, the fact table and the run log."""
