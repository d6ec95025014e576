"""Ready-made queries. Each takes a session and the folder of the input tables and returns a DataFrame.

Queries that write do so in a fresh folder of the shared workspace and return what they read back. Dates that stand
for "today" are keyword arguments, whose defaults suit tables that cover the spring of 2025.

Where SQL can state a query's result, the constant ``<QUERY>_SQL`` beside it does, in DuckDB's dialect and as plainly
as possible. The tests hold every query to it.
"""
