"""Registry decisions, the forecast ledger, evaluation metrics and ordered operators."""

import datetime as dt
import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from shelfcast.operators import registry as reg
from shelfcast.operators.ordering import running_totals

REGISTRY_SCHEMA = ("name string, version string, current_stage string, "
                   "tags map<string,string>, run_id string, created_at timestamp_ntz")
T0 = dt.datetime(2024, 1, 1)


def _registry(spark, rows):
    return spark.createDataFrame([(*r, T0) for r in rows], REGISTRY_SCHEMA)


def test_versions_compare_numerically(spark):
    r = _registry(spark, [("m", "9", "None", {"candidate": "challenger"}, "r9"),
                          ("m", "10", "None", {"candidate": "challenger"}, "r10"),
                          ("m", "11", "Archived", {"candidate": "challenger"}, "r11"),
                          ("m", "12", "Production", {"candidate": "champion"}, "r12"),
                          ("m", "2", "Production", {"candidate": "champion"}, "r2"),
                          ("n", "1", "Production", None, "n1")])
    best, without = reg.latest_challengers(r)
    assert [(x.name, x.version) for x in best.collect()] == [("m", "10")]
    assert [x.name for x in without.collect()] == ["n"]
    prod = {x.name: (x.version, x.production_count) for x in reg.production_models(r).collect()}
    assert prod == {"m": ("12", 2), "n": ("1", 1)}
    new = reg.register_challengers(r, spark.createDataFrame([("m",), ("z",)], "name string"),
                                   "tok", T0)
    assert {x.name: x.version for x in new.collect()} == {"m": "13", "z": "1"}


def test_promote_without_champion_keeps_other_tags(spark):
    r = _registry(spark, [("a", "1", "None", {"candidate": "challenger", "team": "x"}, "a1"),
                          ("a", "2", "None", {"candidate": "challenger"}, "a2"),
                          ("b", "1", "Production", {"candidate": "champion"}, "b1"),
                          ("b", "2", "None", {"candidate": "challenger"}, "b2")])
    out = {(x.name, x.version): (x.current_stage, x.tags) for x in
           reg.promote_without_champion(r).collect()}
    assert out[("a", "2")] == ("Production", {"candidate": "champion"})
    assert out[("a", "1")][0] == "None"
    assert out[("b", "2")] == ("None", {"candidate": "challenger"})


def test_promotion_decision_cases(spark):
    names = ["none", "worse", "equal", "better", "failed"]
    challengers = spark.createDataFrame([(n, "2", 5.0) for n in names],
                                        "name string, version string, rmse double")
    champions = spark.createDataFrame(
        [("worse", "1", 6.0), ("equal", "1", 5.0), ("better", "1", 4.0), ("failed", "1", None)],
        "name string, version string, rmse double")
    got = {r.name: r.promote for r in reg.promotion_decisions(challengers, champions).collect()}
    assert got == {"none": True, "worse": True, "equal": False, "better": False, "failed": True}


def test_apply_promotions(spark):
    r = _registry(spark, [("a", "1", "Production", {"candidate": "champion"}, "a1"),
                          ("a", "2", "None", {"candidate": "challenger"}, "a2"),
                          ("b", "1", "Production", {"candidate": "champion"}, "b1"),
                          ("b", "2", "None", {"candidate": "challenger"}, "b2")])
    decisions = spark.createDataFrame([("a", "2", True), ("b", "2", False)],
                                      "name string, challenger_version string, promote boolean")
    out = {(x.name, x.version): (x.current_stage, x.tags["candidate"]) for x in
           reg.apply_promotions(r, decisions).collect()}
    assert out == {("a", "1"): ("Archived", "champion"), ("a", "2"): ("Production", "champion"),
                   ("b", "1"): ("Production", "champion"), ("b", "2"): ("Archived", "challenger")}


def test_fingerprint_ignores_order(spark):
    df = spark.range(200).select((F.col("id") % 3).cast("string").alias("k"),
                                 (F.col("id") * 1.5).alias("v"))
    a = {r.k: r.digest for r in reg.dataset_fingerprint(df, ["k"]).collect()}
    b = {r.k: r.digest for r in reg.dataset_fingerprint(df.repartition(7).orderBy(F.rand(1)),
                                                        ["k"]).collect()}
    assert a == b and all(len(d) == 8 for d in a.values())
    changed = df.withColumn("v", F.when(F.col("v") == 0.0, 1.0).otherwise(F.col("v")))
    assert {r.k: r.digest for r in reg.dataset_fingerprint(changed, ["k"]).collect()}["0"] != a["0"]


def test_running_totals_match_cumsum(spark):
    rng = np.random.default_rng(1)
    ys = rng.integers(0, 2, 500)
    scores = rng.integers(0, 40, 500)
    df = spark.createDataFrame([(i, int(s), int(y)) for i, (s, y) in enumerate(zip(scores, ys))],
                               "id long, score long, y long").repartition(6)
    out = running_totals(df, [F.desc("score"), F.asc("id")], ["y"], partitions=4).collect()
    order = sorted(range(500), key=lambda i: (-scores[i], i))
    want = np.cumsum(ys[order])
    got = sorted(out, key=lambda r: r._row)
    assert [r._row for r in got] == list(range(1, 501))
    assert [r.y_cum for r in got] == list(want)
