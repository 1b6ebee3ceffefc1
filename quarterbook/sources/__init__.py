"""Readers and writers for ZIP archives, delimited text, company JSON and warehouse tables."""
