"""Fulfilment reports: shipments, carriers, stock and returns."""
