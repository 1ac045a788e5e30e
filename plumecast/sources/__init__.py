"""Readers and writers for input tables, landed responses, delivered files and the stores that jobs maintain."""
