"""Analyses and their building blocks, implemented as DataFrame transformations."""
