"""Declared schemas, raw feed readers and table writers."""
