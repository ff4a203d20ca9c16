"""Readers and writers of the swap tables."""
