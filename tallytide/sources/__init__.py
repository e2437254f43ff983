"""Data sources and sinks: folders, catalogs, databases, JSON files and web APIs."""
