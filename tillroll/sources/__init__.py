"""Readers and writers: export files, landing tables, warehouse tables and scratch space."""
