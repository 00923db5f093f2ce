"""Readers and writers: fleet trip files, the zone lookup, the fact table,
append-only logs and caller-chosen sample or staging tables."""
