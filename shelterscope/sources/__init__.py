"""Readers for the scenario tables and raw simulator logs, and table writers."""
