"""Column expressions that use only built-in Spark functions and are independent of the session time zone.

The helpers take column names. Nearly every job uses them, so larger expressions are written as SQL strings, which
need a single JVM call instead of one per operator.
"""
