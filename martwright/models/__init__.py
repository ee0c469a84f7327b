"""Predictive and clustering models.

Predictive jobs train only on data available before ``cutoff`` and are evaluated on later data. The
fitted model is stored as ``model.<name>`` and its evaluation metrics as ``model_quality.<name>``.
"""
