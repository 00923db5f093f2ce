"""Helpers for comparing job results with reference results in tests."""
