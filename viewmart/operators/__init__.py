"""DataFrame-to-DataFrame transformations.

Operators that take ``events`` expect the ``schemas.RAW_EVENTS`` schema; filter them to the registered videos with
``star.tracked`` first. Operators that take a ``fact`` expect ``schemas.FACT``. No table has a broadcast hint, because
all of them grow with the data; Spark chooses the join strategy from measured sizes. Only the ``screening`` filter is
always broadcast, since its size is bounded.
"""
