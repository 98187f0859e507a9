"""Operators that turn a collected text corpus into training data."""
