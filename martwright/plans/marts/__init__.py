"""Rebuild the five marts from the raw layer and validate them."""
