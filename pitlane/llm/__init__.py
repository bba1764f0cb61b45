"""Operators that turn a corpus of documents into training data: filtering, deduplication,
similarity joins, classification, mixing and tokenising."""
