"""Incremental table updates that handle late, out-of-order and duplicate ad files and click deliveries."""
