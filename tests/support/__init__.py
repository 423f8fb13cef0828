"""Test data builders and pure-Python reference implementations for validating the Spark queries."""
