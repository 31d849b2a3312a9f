"""Operators implemented as DataFrame transformations."""
