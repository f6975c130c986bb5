"""Read-only reports on bronze deliveries, silver loads and fraud in the silver data."""
