"""Storage for job tables and intermediate results."""
