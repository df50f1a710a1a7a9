"""Readers and writers for input tables, raw CSV files, intermediate results, models and exports."""
