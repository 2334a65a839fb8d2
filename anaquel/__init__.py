"""Spark jobs for a coded item catalog (group > class > family > item) and its asset register."""

__version__ = "0.1.0"
