"""Readers and writers for tables, databases, supplier API responses and invoice files."""
