"""Analytical operators, one module per subject; all are DataFrame -> DataFrame."""
