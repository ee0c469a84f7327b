"""Text preprocessing for language-model training: filtering, deduplication, mixing and packing.

Each operator has its own module and works on DataFrames. ``queries`` applies them to a directory
of Parquet tables, and ``kernels`` contains the array routines that their tasks run. Nothing else in
the library depends on this package.
"""
