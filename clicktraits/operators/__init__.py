"""Reusable DataFrame transformations, parameterized by column name so that they work with any event log."""
