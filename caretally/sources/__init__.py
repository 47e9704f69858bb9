"""Readers and writers for tables with declared schemas, file formats, landing folders, databases and web services."""
