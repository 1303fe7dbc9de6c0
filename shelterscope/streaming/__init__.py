"""Keeping scenario metrics current as simulator output files land."""
