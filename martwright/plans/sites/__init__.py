"""Warehouse network planning: demand distribution, delivery distances and site selection."""
