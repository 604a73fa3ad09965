import math

import pytest

from tests.tables import frame
from txrisk.functions.vectors import is_complete_vector


@pytest.mark.parametrize("kind", ["double", "float"])
def test_complete_vector_requires_seven_finite_values(spark, kind):
    invalid_vectors = (
        [0.0] * 3 + [value] + [0.0] * 3
        for value in (None, math.nan, math.inf, -math.inf)
    )
    cases = [
        ([1e30] * 7, True),
        *(
            (vector, False)
            for vector in (None, [], [0.0] * 6, [0.0] * 8, [None] * 7, *invalid_vectors)
        ),
    ]
    result_df = frame(
        spark, cases, f"vector array<{kind}>, expected boolean"
    ).withColumn("found", is_complete_vector("vector"))
    assert [row for row in result_df.collect() if row.found is not row.expected] == []
