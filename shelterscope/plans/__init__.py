"""Composite jobs: reports over scenario metrics and features, and the training table."""
