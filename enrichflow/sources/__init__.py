"""Data sources and sinks: folders, tables, files, databases and the CRM API."""
