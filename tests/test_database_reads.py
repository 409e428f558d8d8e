"""Database landing without a database: a stand-in answers the reader's SQL from the table files."""

from __future__ import annotations

from functools import reduce

import pytest
from tierforge.sources.readers import range_predicates


@pytest.mark.parametrize("starts", [[], [3], [3, 3, 3], [1, 4, 4, 9], ["a", "it's", "z"]])
def test_every_row_is_in_one_range(spark, starts):
    values = [None, *("", "a", "b", "it's", "it's", "zz")] if starts and isinstance(starts[0], str) else [None, *range(12)]
    rows = spark.createDataFrame([(v,) for v in values], "v " + ("string" if "" in values else "int"))
    parts = range_predicates("v", starts)
    assert len(parts) == max(1, len(set(starts)))
    assert sorted(str(r.v) for p in parts for r in rows.where(p).collect()) == sorted(map(str, values))
