"""Readers and writers for text logs, folder listings, tables and stores."""
