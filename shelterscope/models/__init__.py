"""Surrogate models: splits, scaling, least squares, trees, the neural surrogate and scoring."""
