from collections import Counter

import pytest

from tests import awkward_tables
from tests.worked.rows import registry


def _count_rounded_rows(rows) -> Counter:
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that asserts a query produces the expected rows from the given tables.

    The default registry assigns ``a`` and ``b`` to the social channel and ``c`` to the video channel.
    """

    def assert_query_result(query, expected, **tables):
        tables.setdefault("media_registry", registry(a="social", b="social", c="video"))
        assert _count_rounded_rows(
            query(spark, awkward_tables.write(tmp_path, tables)).collect()
        ) == _count_rounded_rows(expected)

    return assert_query_result
