"""spread_join returns exactly what the plain join returns, hot keys or not."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lodestar.operators.joins import spread_join


def canon(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_spread_join_equals_plain_join(spark, how):
    # one key holds a third of the rows, with exact copies among them; NULL keys and unmatched keys too
    big_rows = [(i, 7 if i % 3 == 0 else (None if i % 50 == 1 else i % 40)) for i in range(3000)]
    big_rows += [(-1, 7)] * 200
    big = spark.createDataFrame(big_rows, "id int, k int")
    small = spark.createDataFrame([(k, f"v{k}", k % 2) for k in range(0, 30)] + [(7, "again", 1)],
                                  "sk int, v string, flag int")
    extra = F.col("flag") >= 0
    spread = spread_join(big, small, "k", "sk", how, extra=extra, buckets=8, keys=[7, 3])
    plain = big.join(small, (big["k"] == small["sk"]) & extra, how)
    assert canon(spread) == canon(plain)
    assert spread.columns == plain.columns


def test_no_hot_keys_is_a_plain_join(spark):
    big = spark.createDataFrame([(i, i % 500) for i in range(1000)], "id int, k int")
    small = spark.createDataFrame([(k,) for k in range(500)], "sk int")
    joined = spread_join(big, small, "k", "sk")
    assert joined.count() == 1000
    assert "_spread_bucket" not in joined._jdf.queryExecution().executedPlan().toString()
