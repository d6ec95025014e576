"""Optimizer barrier that prevents repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def pushdown_barrier(column: Column) -> Column:
    """Wrap ``column`` to block predicate pushdown, which would re-evaluate it in every filter that references it."""
    return explode(array(column))
