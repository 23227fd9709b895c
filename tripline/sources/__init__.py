"""Readers: raw trip layouts, zone tables, the delivery log, staged CSV, databases."""
