"""Incremental table updates using change data capture (CDC) instead of full reloads."""
