"""Ingestion jobs that load export files and raw lines into the four typed tables."""
