"""Stateful jobs over a warehouse folder: ingest, refresh, chunk maintenance, exports."""
