"""Batch jobs. Each reads and writes through ``sources``, logs what it did, and is safe to rerun."""
