"""Test the built-in queries on small synthetic datasets against hand-computed results."""
