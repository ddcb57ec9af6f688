"""Skew-resistant DataFrame operators that keep tasks balanced when one key dominates the data."""
