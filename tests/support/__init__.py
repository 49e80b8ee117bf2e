"""Test helpers and pure-Python reference implementations of the Spark jobs."""
