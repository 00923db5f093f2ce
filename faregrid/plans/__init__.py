"""The jobs: reports, fleet migration, quality, metrics and loading, as
DataFrame functions, plus ``jobs`` that run them over a folder of tables."""
