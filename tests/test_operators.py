"""Operators on small inputs built by the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from keyloom.operators.aggregate import mean_per_key, sum_global, sum_per_key
from keyloom.operators.cogroup import cogroup, cogroup_counts, filter_by_scalar
from keyloom.operators.custom import CombineFn, MeanFn, combine_custom, flat_map, flat_map_tagged, reduce_custom, register_flat_map, tagged_output
from keyloom.operators.panes import pane_starts, timed_panes
from keyloom.operators.route import fan_out, partition_by, union_all
from keyloom.operators.windows import batch_sizes, group_into_batches, tumbling_windows
from keyloom.functions.render import render_groups, render_pairs

# Sample integers: one 35-value block, three times.
BLOCK = [1, 2, -1, 4, 543, 654, 6745, 78, 567, 4566, 346, 454, 567, 4786, 58, 765, 7, 453,
         6, 54, 876, 9, 576, 7, 5437, 56, 9, 78, 0, 7, 8, 45, 7568, 57, 69]
NUMBERS = BLOCK * 3


def test_number_sample_figures(spark):
    df = spark.createDataFrame([(n,) for n in NUMBERS], "n int")
    assert sum_global(df, "n").first()["total"] == 106371
    evens = df.where(F.pmod("n", 2) == 0)
    assert evens.count() == 54
    assert evens.agg(F.sum(F.col("n") + 10)).first()[0] == 61050
    assert sum_global(df.where(F.lit(False)), "n").first()["total"] == 0


def test_keyed_sample(spark):
    rows = [("cat", 1), ("cat", 5), ("cat", 9), ("dog", 5), ("dog", 2), ("and", 1), ("and", 2),
            ("and", 6), ("jump", 3), ("tree", 2)]
    df = spark.createDataFrame(rows, "key string, value int")
    totals = {r[0]: r[1] for r in sum_per_key(df).select(render_pairs("key", "total")).collect()
              for r in [r[0].split(": ")]}
    assert totals == {"cat": "15", "dog": "7", "and": "9", "jump": "3", "tree": "2"}
    means = sorted(r[0] for r in mean_per_key(df).select(render_pairs("key", "mean")).collect())
    assert means == ["and: 3.0", "cat: 5.0", "dog: 3.5", "jump: 3.0", "tree: 2.0"]


def test_java_double_rendering(spark):
    df = spark.createDataFrame([(1e7,), (5.0,)], "m double")
    assert sorted(r[0] for r in df.select(F.col("m").cast("string")).collect()) == ["1.0E7", "5.0"]


def test_contact_cogroup(spark):
    emails = spark.createDataFrame([("amy", "amy@example.com"), ("carl", "carl@example.com"),
                                    ("carl", "carl@email.com"), ("julia", "julia@example.com")],
                                   "key string, value string")
    phones = spark.createDataFrame([("amy", "111-222-3333"), ("james", "222-333-4444"),
                                    ("amy", "333-444-5555"), ("carl", "444-555-6666")],
                                   "key string, value string")
    book = cogroup(emails, phones, names=("emails", "phones"))
    lines = sorted(r[0] for r in book.select(render_groups("key", "emails", "phones")).collect())
    assert lines == [
        "amy : [amy@example.com] : [111-222-3333, 333-444-5555]",
        "carl : [carl@email.com, carl@example.com] : [444-555-6666]",
        "james : [] : [222-333-4444]",
        "julia : [julia@example.com] : []",
    ]
    counts = {r["key"]: (r["c0"], r["c1"]) for r in
              cogroup_counts([emails, phones], "key", ("c0", "c1")).collect()}
    assert counts == {"amy": (1, 2), "carl": (2, 1), "james": (0, 1), "julia": (1, 0)}


def test_cogroup_keeps_null_values_and_keys(spark):
    a = spark.createDataFrame([("k", None), (None, "x")], "key string, value string")
    b = spark.createDataFrame([("k", "y")], "key string, value string")
    got = {r["key"]: (r["left"], r["right"]) for r in cogroup(a, b).collect()}
    assert got == {"k": ([None], ["y"]), None: (["x"], [])}


def test_filter_by_scalar_keeps_ties(spark):
    df = spark.createDataFrame([("a", 3), ("b", 1), ("c", 3)], "line string, n int")
    got = sorted(r["line"] for r in filter_by_scalar(df, "n", F.max("n")).collect())
    assert got == ["a", "c"]


def test_union_and_fan_out(spark):
    a = spark.createDataFrame([(1,), (1,)], "n int")
    assert union_all([a, a, a]).count() == 6
    rec = spark.createDataFrame([("CA", "Ana", "p1", "c1")], "state string, name string, product string, city string")
    got = sorted(tuple(r) for r in fan_out(rec, "state", ["name", "product", "city"]).collect())
    assert got == [("CA", "city", "c1"), ("CA", "name", "Ana"), ("CA", "product", "p1")]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(-1000, 1000), max_size=40))
def test_parity_partition_is_disjoint_and_complete(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "n int")
    parts = partition_by(df, F.pmod("n", 2), 2).collect()
    assert len(parts) == len(values)
    assert all(r["partition"] == r["n"] % 2 for r in parts)


def _seq(spark, scale_ms):
    rows = [("000", v, dt.datetime.fromtimestamp(scale_ms * v / 1000, dt.timezone.utc)) for v in range(1, 10000)]
    return spark.createDataFrame(rows, "key string, value bigint, ts timestamp")


def _sizes(spark, df):
    counts = tumbling_windows(df, "ts", "1 second", end=None).groupBy("key", "window_start").agg(
        F.count("*").alias("c"))
    return sorted(r["size"] for r in batch_sizes(counts, "c", 100).collect())


def test_batch_sizes_one_window(spark):
    df = spark.createDataFrame([("000", v) for v in range(1, 10000)], "key string, value bigint") \
        .withColumn("ts", F.lit(dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)))
    assert _sizes(spark, df) == [99] + [100] * 99


def test_batch_sizes_value_as_millis(spark):
    assert _sizes(spark, _seq(spark, 1)) == [99] + [100] * 99


def test_batch_sizes_four_times_value(spark):
    assert _sizes(spark, _seq(spark, 4)) == [49] + [50] * 39 + [100] * 80


def test_batches_members(spark):
    df = _seq(spark, 4)
    win = tumbling_windows(df, "ts", "1 second", end=None)
    batches = group_into_batches(win, ["key", "window_start"], "value", 100, "value", "batch_no", "m")
    rows = batches.collect()
    assert sum(len(r["m"]) for r in rows) == 9999
    assert sorted(v for r in rows for v in r["m"]) == list(range(1, 10000))
    first = [r for r in rows if r["batch_no"] == 1 and 250 in r["m"]][0]
    assert first["m"] == list(range(250, 350))


def _minute(m):
    return dt.datetime(2026, 3, 2, 0, m, tzinfo=dt.timezone.utc)


def test_pane_timeline(spark):
    rows = [(_minute(3), "CA", "Ana", "p1", "c1"), (_minute(8), "NY", "Bo", "p2", "c2"),
            (_minute(12), "CA", "Cy", "p1", "c3"), (_minute(13), "CA", "Di", "p3", "c1")]
    df = spark.createDataFrame(rows, "t timestamp, state string, name string, product string, city string")
    panes = timed_panes(df, "state", "t", 600, {"names": "name", "products": "product", "cities": "city"})
    lines = sorted(r[0] for r in panes.select(render_groups("state", "names", "products", "cities")).collect())
    assert lines == ["CA : [Ana, Cy] : [p1, p1] : [c1, c3]", "CA : [Di] : [p3] : [c1]",
                     "NY : [Bo] : [p2] : [c2]"]


def test_panes_differ_from_tumbling_and_sessions(spark):
    # A busy key: a tick every 4 minutes for an hour never goes quiet for 10 minutes.
    rows = [("k", _minute(4 * i)) for i in range(15)]
    df = spark.createDataFrame(rows, "k string, t timestamp")
    starts = sorted({r["pane_start"].minute for r in pane_starts(df, "k", "t", 600).collect()})
    assert starts == [0, 12, 24, 36, 48]


def test_combine_custom_equals_builtin_mean(spark):
    rows = [("a", 1), ("a", 2), ("b", 2147483647), ("b", 2147483647), ("c", -5)]
    df = spark.createDataFrame(rows, "key string, value int").repartition(3)
    got = {r["key"]: r["result"] for r in combine_custom(df, "key", "value", MeanFn()).collect()}
    want = {r["key"]: r["mean"] for r in mean_per_key(df).collect()}
    assert got == want


def test_reduce_custom_python_and_ufunc(spark):
    df = spark.createDataFrame([(v,) for v in range(-50, 1000)], "v bigint").repartition(4)
    assert reduce_custom(df, "v", lambda a, b: a + b, 0).first()["result"] == sum(range(-50, 1000))
    assert reduce_custom(df, "v", np.add, 0).first()["result"] == sum(range(-50, 1000))
    assert reduce_custom(df.where("v > 5000"), "v", np.add, 0).first()["result"] == 0


def test_reduce_custom_merges_large_partials_in_a_tree(spark):
    df = spark.range(0, 4000, 1, 40).selectExpr("id % 1000 AS v")
    distinct = reduce_custom(df.selectExpr("array(v) AS v"), "v", lambda a, b: sorted({*a, *b}), [], "array<bigint>")
    assert distinct.first().result == list(range(1000))
    assert distinct._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 4


def test_flat_map_and_tags(spark):
    df = spark.createDataFrame([(1, "a b"), (2, ""), (3, "c")], "id bigint, s string")
    out = flat_map(df, lambda r: [(r["id"], t) for t in r["s"].split()], "id bigint, tok string")
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a"), (1, "b"), (3, "c")]

    def split(r):
        yield ("long" if len(r["s"]) > 1 else "short"), (r["id"],)

    tagged = flat_map_tagged(df, split, "id bigint", ["long", "short"])
    assert sorted(r["id"] for r in tagged_output(tagged, "short").collect()) == [2, 3]


def _sums() -> CombineFn:
    class Sums(CombineFn):
        def create(self):
            return 0

        def add(self, acc, value):
            return acc + int(value)

        merge = add

        def extract(self, acc):
            return acc

    return Sums()


def test_user_functions_keep_integers_and_nulls(spark):
    big = 2**53 + 1
    df = spark.createDataFrame([("a", big), ("a", None), (None, 1), ("b", None)], "k string, v bigint").coalesce(1)
    out = flat_map(df, lambda r: [(r["k"], r["v"])], "k string, v bigint")
    assert Counter(map(tuple, out.collect())) == Counter(map(tuple, df.collect()))
    tagged = flat_map_tagged(df, lambda r: [("none" if r["v"] is None else "some", (r["v"],))], "v bigint", ["none", "some"])
    assert sorted(r.v for r in tagged_output(tagged, "some").collect()) == [1, big]
    assert tagged_output(tagged, "none").count() == 2
    assert reduce_custom(df, "v", np.add, 0).first().result == big + 1
    assert reduce_custom(df, "v", max, 0).first().result == big
    assert {r.k: r.result for r in combine_custom(df, "k", "v", _sums(), "bigint").collect()} == {"a": big, None: 1}


def test_combine_custom_hands_on_partials(spark):
    df = spark.range(5000).selectExpr("id % 7 AS k", "id AS v")
    assert {r.k: r.result for r in combine_custom(df, "k", "v", _sums(), "bigint", keys_held=3).collect()} == {
        k: sum(range(k, 5000, 7)) for k in range(7)}


def _sequential_starts(times, delay):
    starts, deadline = {}, None
    for t in sorted(set(times)):
        if deadline is None or t >= deadline:
            start, deadline = t, t + delay
        starts[t] = start
    return starts


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "hot"]), st.integers(0, 400)), min_size=1, max_size=120),
       st.sampled_from([1, 2, 3, 32]), st.sampled_from([7, 10, 25]))
def test_block_parallel_cut_equals_sequential(spark, pairs, block_panes, delay):
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(k, base + dt.timedelta(seconds=s)) for k, s in pairs]
    df = spark.createDataFrame(rows, "k string, t timestamp")
    got = {(r["k"], r["t"]): r["pane_start"] for r in pane_starts(df, "k", "t", delay, block_panes=block_panes).collect()}
    for k in {k for k, _ in pairs}:
        secs = [s for kk, s in pairs if kk == k]
        want = _sequential_starts(secs, delay)
        for s in secs:
            key = (k, (base + dt.timedelta(seconds=s)).replace(tzinfo=None))
            assert got[key].replace(tzinfo=None) == (base + dt.timedelta(seconds=want[s])).replace(tzinfo=None)


def test_block_parallel_cut_periodic_chains(spark):
    # Ticks every 6 seconds with a 10-second delay never merge two chains:
    # entries 0 and 6 give disjoint start sequences, so every block depends
    # on the one before it.
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    secs = list(range(0, 600, 6))
    df = spark.createDataFrame([("p", base + dt.timedelta(seconds=s)) for s in secs], "k string, t timestamp")
    want = _sequential_starts(secs, 10)
    for bp in (1, 2, 5):
        got = {r["t"].replace(tzinfo=None): r["pane_start"].replace(tzinfo=None)
               for r in pane_starts(df, "k", "t", 10, block_panes=bp).collect()}
        for s in secs:
            t = (base + dt.timedelta(seconds=s)).replace(tzinfo=None)
            assert got[t] == (base + dt.timedelta(seconds=want[s])).replace(tzinfo=None)


@pytest.mark.parametrize("kind", ["bigint", "string", "timestamp"])
def test_batches_of_a_busy_key_are_cut_by_rank(spark, kind):
    key = F.when(F.col("id") % 10 == 0, F.lit("rare")).when(F.col("id") % 10 == 1, F.lit(None)).otherwise("busy")
    order = F.format_string("%06d", "id") if kind == "string" else F.col("id").cast(kind)
    rows = spark.range(0, 5000, 1, 7).select(key.alias("k"), order.alias("at"), "id")
    want = []
    for name, ids in (("busy", [i for i in range(5000) if i % 10 > 1]), ("rare", list(range(0, 5000, 10))), (None, list(range(1, 5000, 10)))):
        want += [(name, n + 1, ids[n * 300 : n * 300 + 300]) for n in range(-(-len(ids) // 300))]
    got = group_into_batches(rows, ["k"], "at", 300, "id", "batch_no", "m").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("size", [1, 7, 300, 2500, 9000])
def test_batches_go_on_across_ranges(spark, size):
    groups = {"busy": range(0, 4000), None: range(4000, 4900), "rare": range(4900, 4903)}
    rows = [(k, None if i == 0 else i, i) for k, ids in groups.items() for i in ids]
    want = [(k, n + 1, list(ids[n * size : n * size + size])) for k, ids in groups.items() for n in range(-(-len(ids) // size))]
    df = spark.createDataFrame(rows, "k string, at bigint, id bigint").repartition(5)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        batches = group_into_batches(df, ["k"], "at", size, "id", "batch_no", "m")
        assert sorted(map(tuple, batches.collect()), key=repr) == sorted(want, key=repr)
        assert group_into_batches(df.where("id < 0"), ["k"], "at", size, "id").isEmpty()
    finally:
        spark.conf.set(coalesce, before)


def test_batches_are_collected_where_their_rows_are_numbered(spark):
    df = spark.range(100).select((F.col("id") % 3).alias("k"), "id")
    collected = group_into_batches(df, ["k"], "id", 10)._jdf.queryExecution().executedPlan().toString().split("row_number()")[0]
    assert "Exchange" not in collected


def test_user_function_from_sql(spark):
    spark.createDataFrame([(1, "a b"), (2, ""), (3, None), (2**60, "c")], "id bigint, line string").createOrReplaceTempView("lines_of_test")
    register_flat_map(spark, "tokens_of_test", lambda i, line: [{"token": t, "twice": 2 * i} for t in (line or "").split()], "twice bigint, token string")
    found = spark.sql("SELECT t.id, f.twice, f.token FROM lines_of_test t, LATERAL tokens_of_test(t.id, t.line) f")
    assert sorted(map(tuple, found.collect())) == [(1, 2, "a"), (1, 2, "b"), (2**60, 2**61, "c")]
