"""Readers and writers for input tables, data exchange files and tables maintained by jobs."""
