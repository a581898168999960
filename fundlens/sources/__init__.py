"""Readers and writers: declared table schemas, CSV report files."""
