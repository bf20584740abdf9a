"""Readers for landed files and the document validation that decides what can be loaded."""
