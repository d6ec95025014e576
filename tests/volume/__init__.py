"""Test how much data the jobs shuffle and write. All test data is synthetic."""
