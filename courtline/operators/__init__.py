"""Reusable DataFrame operators, independent of the box-score names."""
