"""Tests of the corpus operators and of the pipeline built from them."""
