"""Persisted inventories for catalogs that are too large to list again for every job."""
