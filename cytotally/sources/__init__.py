"""Readers and writers for CSV deliveries, raw lines, and the table and report store."""
