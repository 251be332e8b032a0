"""Operators for preparing LLM training data from a text corpus. See README.md in this package for usage."""
