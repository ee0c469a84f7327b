"""Structured Streaming jobs that incrementally update stored tables.

Each ``start_*`` function takes streaming DataFrames and a lake, and returns the running query.
The jobs use no watermarks, so results stay exact for arbitrarily late data. Long-lived state is
stored in lake tables, where it is compressed and can be pruned, and the state store holds only
running aggregates. Restarting a job on the same lake resumes it from its checkpoint.
"""
