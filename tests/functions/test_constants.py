import math
from datetime import date

from pyspark.sql.functions import array, expr

from txrisk.functions.constants import constant_array, constant_map, to_sql_double


def test_literals_preserve_full_precision(spark):
    doubles = [0.1 + 0.2, -5e-324, 1.7976931348623157e308, math.inf]
    cutoffs = {date(1969, 12, 31): -(2**63), date(2034, 1, 1): 2**63 - 1}
    literals_df = spark.range(1).select(
        constant_array(doubles, "double"),
        array(*(expr(to_sql_double(value)) for value in doubles)),
        constant_map(cutoffs, "date", "bigint"),
        constant_map({}, "date", "bigint"),
    )
    assert tuple(literals_df.first()) == (doubles, doubles, cutoffs, {})
