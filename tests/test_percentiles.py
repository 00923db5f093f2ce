"""Distributed exact percentiles against a brute-force sort of each group."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from faregrid.operators.quantiles import (
    Grouping,
    approx_grouped_percentiles,
    grouped_percentiles,
    percentiles_per_grouping,
)


def brute(values, p):
    vals = sorted(v for v in values if v is not None and not math.isnan(v))
    if not vals:
        return None
    pos = (len(vals) - 1) * p
    lo, hi = math.floor(pos), math.ceil(pos)
    if lo == hi or vals[lo] == vals[hi]:
        return vals[lo]
    return (hi - pos) * vals[lo] + (pos - lo) * vals[hi]


def make_rows(seed=7):
    rnd = random.Random(seed)
    rows = []
    # a hot group with heavy-tailed, repeated and negative values
    for _ in range(3000):
        x = rnd.choice([rnd.lognormvariate(3, 2), rnd.choice([10.0, 10.0, 25.5]), -rnd.expovariate(0.1), 1e12])
        rows.append(("hot", x))
    # a hot group of one repeated value
    rows += [("same", 4.25)] * 500
    # small groups, with NULL and NaN values that are ignored
    for g in range(20):
        for _ in range(rnd.randint(1, 30)):
            rows.append((f"g{g}", rnd.uniform(-5, 5)))
    rows += [("g0", None), ("g1", float("nan")), ("only_null", None)]
    return rows


def test_groups_of_all_sizes_match_brute_force(spark):
    rows = make_rows()
    df = spark.createDataFrame(rows, "g string, x double")
    ps = {"p50": 0.5, "p01": 0.01, "all": [0.0, 0.25, 0.9, 0.99, 1.0]}
    out = grouped_percentiles(
        df, ["g"], F.col("x"), ps, [F.count(F.lit(1)).alias("n")],
    )
    got = {r["g"]: r for r in out.collect()}
    groups = {}
    for g, x in rows:
        groups.setdefault(g, []).append(x)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        r = got[g]
        assert r["n"] == len(vals)
        for name, p in ps.items():
            want = [brute(vals, q) for q in p] if isinstance(p, list) else brute(vals, p)
            have = r[name]
            if want is None or (isinstance(want, list) and want[0] is None):
                assert have is None or all(v is None for v in have)
            else:
                np.testing.assert_allclose(np.array(have, dtype=float), np.array(want, dtype=float), rtol=1e-12)


def test_values_1_2_3_10(spark):
    df = spark.createDataFrame([("a", float(v)) for v in (1, 2, 3, 10)], "g string, x double")
    r = grouped_percentiles(df, ["g"], F.col("x"), {"q": [0.5, 0.9, 0.99]}).first()
    np.testing.assert_allclose(r["q"], [2.5, 7.9, 9.79], rtol=1e-12)


def test_approx_within_rank_bound(spark):
    rnd = random.Random(3)
    vals = [rnd.lognormvariate(0, 1) for _ in range(5000)]
    df = spark.createDataFrame([("a", v) for v in vals], "g string, x double")
    r = approx_grouped_percentiles(df, ["g"], F.col("x"), {"m": 0.5}).first()
    rank = sum(1 for v in vals if v < r["m"])
    assert abs(rank - 0.5 * len(vals)) <= 0.01 * len(vals)


def test_groupings_share_their_passes(spark):
    """Several groupings at once give what each gives alone; one of them leaves rows out."""
    rnd = random.Random(11)
    rows = [(rnd.choice(["a", "b", None]), rnd.randint(1, 3), rnd.choice([rnd.uniform(-1, 9), 2.0, None])) for _ in range(800)]
    df = spark.createDataFrame(rows, "g string, h int, x double")
    some = F.col("h") > 1
    groupings = [Grouping(["g"]), Grouping(["h", "g"]), Grouping(["h"], where=some)]
    aggs, ps = [F.count(F.lit(1)).alias("n"), F.sum("h").alias("s")], {"m": 0.5, "q": [0.1, 0.9]}
    together = percentiles_per_grouping(df, groupings, F.col("x"), ps, aggs)
    for number, grouping in enumerate(groupings):
        alone = grouped_percentiles(df if number < 2 else df.where(some), grouping.keys, F.col("x"), ps, aggs)
        found = together.where(F.col("grouping") == number).select(*alone.columns)
        assert sorted(map(str, found.collect())) == sorted(map(str, alone.collect()))


def test_value_is_computed_once_per_row_for_all_groupings(spark):
    calls = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(x):
        calls.add(1)
        return float(x)

    rows = spark.range(100).selectExpr("id AS x", "id % 2 AS a", "id % 5 AS b")
    groupings = [Grouping(["a"]), Grouping(["b"]), Grouping(["a", "b"])]
    found = percentiles_per_grouping(rows, groupings, counted("x"), {"p": 0.5})
    assert {(r.a, r.p) for r in found.where("grouping = 0").collect()} == {(0, 49.0), (1, 50.0)}
    assert calls.value <= 3 * 100  # once per row and read, however many groupings there are
