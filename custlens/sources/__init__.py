"""Readers and writers for the customer snapshot and its rule tables."""
