"""Readers for stored tables, landing files and relational databases."""
