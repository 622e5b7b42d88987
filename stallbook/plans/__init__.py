"""Warehouse load plans: staging, dimensions, the fact table, integrity checks and refresh."""
