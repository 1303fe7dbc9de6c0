"""Column expressions shared by the jobs: key parsing, id cleaning, statistics."""
