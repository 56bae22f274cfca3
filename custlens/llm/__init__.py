"""Operators that turn raw text documents into training data: cleaning, deduplication,
classification, redaction, nearest neighbours, source mixing and packing."""
