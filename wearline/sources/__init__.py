"""Readers of the delivered tables and landed log files, and table sinks."""
