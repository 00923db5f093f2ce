"""Column expressions shared by every job: code tables, calendar parts,
trip durations, per-trip ratios and the row guards the reports apply."""
