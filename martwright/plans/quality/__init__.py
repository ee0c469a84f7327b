"""Data quality audits that diagnose failed checks and find source data that would distort marts."""
