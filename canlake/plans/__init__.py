"""Batch jobs that connect operators to stores and can be safely rerun or resumed."""
