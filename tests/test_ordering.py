"""Distributed ordering operators equal their single-machine definitions.

Inputs are small rows built here, with a hot group holding most rows, null
groups, null values and ties, spread over many partitions.
"""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from strata.operators.ordering import number_rows, row_count_groups, running_max_before, with_next_row


def _rows(n=3000, seed=11):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        group = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c", None, "d  "])
        value = None if rnd.random() < 0.1 else rnd.randint(0, 50)
        out.append((i, group, rnd.randint(0, 200), value))
    return out


@pytest.fixture()
def frame(spark):
    return spark.createDataFrame(_rows(), "id long, grp string, ord int, val int").repartition(13)


def test_number_rows_is_dense_and_ordered(frame):
    out = number_rows(frame, ["ord", "id"], "rn").toPandas()
    expected = out.sort_values(["ord", "id"]).reset_index(drop=True)
    assert list(expected["rn"]) == list(range(1, len(out) + 1))


def test_number_rows_with_descending_and_nulls(frame):
    out = number_rows(frame, [F.col("val").desc_nulls_last(), "id"], "rn").toPandas()
    pdf = out.assign(_null=out["val"].isna()).sort_values(["_null", "val", "id"], ascending=[True, False, True])
    assert list(pdf["rn"]) == list(range(1, len(out) + 1))


def test_next_row_matches_lead(frame):
    out = with_next_row(frame, F.col("grp"), ["ord", "id"], ["val", "id"]).toPandas()
    pdf = frame.toPandas()
    pdf["_g"] = pdf["grp"].fillna("\0null")
    pdf = pdf.sort_values(["_g", "ord", "id"])
    pdf["exp_id"] = pdf.groupby("_g")["id"].shift(-1)
    pdf["exp_val"] = pdf.groupby("_g")["val"].shift(-1)
    merged = out.merge(pdf[["id", "exp_id", "exp_val"]], on="id")
    assert len(merged) == len(pdf)
    assert (merged["next_id"].fillna(-1) == merged["exp_id"].fillna(-1)).all()
    assert (merged["next_val"].fillna(-1) == merged["exp_val"].fillna(-1)).all()


def test_running_max_before_matches_window(frame):
    out = running_max_before(frame, F.col("grp"), ["ord", "id"], "val", "prior").toPandas()
    pdf = frame.toPandas()
    pdf["_g"] = pdf["grp"].fillna("\0null")
    pdf = pdf.sort_values(["_g", "ord", "id"])
    pdf["exp"] = pdf.groupby("_g")["val"].transform(lambda s: s.shift(1).expanding().max())
    merged = out.merge(pdf[["id", "exp"]], on="id")
    assert len(merged) == len(pdf)
    assert (merged["prior"].fillna(-1) == merged["exp"].fillna(-1)).all()


@pytest.mark.parametrize("n", [1, 2, 4, 5, 6, 7, 13, 100, 101])
def test_row_count_groups_is_ntile(spark, n):
    df = spark.range(1, n + 1).select(F.col("id").alias("pos"))
    got = [r[0] for r in df.select("pos", row_count_groups("pos", F.lit(n), 5).alias("g"))
           .orderBy("pos").select("g").collect()]
    expected = list(pd.Series(range(n)).pipe(lambda s: s.groupby(_ntile(n, 5)).ngroup() + 1))
    assert got == expected


def _ntile(n, k):
    small, extra = divmod(n, k)
    out = []
    for g in range(k):
        out += [g] * (small + (1 if g < extra else 0))
    return out


def test_identical_rows_are_split_across_tasks(spark):
    # 60% of the rows are copies of one row; the sort must still spread them.
    rows = [(1, "hot", 5, 1)] * 6000 + [(i, "x", i % 7, i % 3) for i in range(4000)]
    df = spark.createDataFrame(rows, "id long, grp string, ord int, val int").repartition(8)
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        from strata.operators.ordering import PID, globally_sorted
        tagged = globally_sorted(df, ["grp", "ord", "val", "id"])
        sizes = [r["count"] for r in tagged.groupBy(PID).count().collect()]
        numbered = number_rows(df, ["grp", "ord", "val", "id"], "rn")
        nums = sorted(r["rn"] for r in numbered.select("rn").collect())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)
    assert max(sizes) < 0.5 * len(rows)
    assert nums == list(range(1, len(rows) + 1))


def _brute_force_pairs(rows, min_orders):
    from collections import Counter, defaultdict
    per_order = defaultdict(set)
    for order, product in rows:
        if order is not None and product is not None:
            per_order[order].add(product)
    counts = Counter()
    for products in per_order.values():
        ps = sorted(products)
        for i in range(len(ps)):
            for j in range(i + 1, len(ps)):
                counts[(ps[i], ps[j])] += 1
    orders = {o for o, _ in rows if o is not None}
    return {k: (v, v / len(orders)) for k, v in counts.items() if v >= min_orders}


@pytest.mark.parametrize("large_orders", [1, 2, 4])
def test_pair_affinity_with_large_orders(spark, large_orders):
    from strata.plans.reports import product_pair_affinity
    rnd = random.Random(large_orders)
    rows = []
    for o in range(400):  # normal orders with 1-6 lines, repeats and a null product
        for _ in range(rnd.randint(1, 6)):
            rows.append((f"SO{o:05d}", rnd.randint(1, 30)))
    rows.append(("SO00001", None))
    for h in range(large_orders):  # large orders holding many distinct products
        rows += [(f"BIG{h}", p) for p in range(1, 61)]
    fact = spark.createDataFrame(rows, "order_number string, product_key long")
    got = {(r["product_key_a"], r["product_key_b"]): (r["orders_together"], round(r["support"], 12))
           for r in product_pair_affinity(fact, min_orders=3).collect()}
    expected = {k: (v, round(s, 12)) for k, (v, s) in _brute_force_pairs(rows, 3).items()}
    assert got == expected
