"""Readers for uploaded files, database files and stacked extracted tables."""
