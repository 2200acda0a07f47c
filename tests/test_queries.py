"""Every report against DuckDB SQL or a brute-force version, on the small
tables and on the odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import Counter, defaultdict

import pytest

import brute
from table_checks import assert_same_rows, data_root, rows_of_spark
from keyloom.plans import contacts, erasure, keyed, numbers, search, ticks, transactions

PLANS_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
                         "keyloom", "plans")

SQL_BACKED = {
    "keyed_totals": keyed.keyed_totals, "keyed_means": keyed.keyed_means,
    "land_keyed_pairs": keyed.land_keyed_pairs, "pair_line_errors": keyed.pair_line_errors,
    "combine_custom": keyed.combine_custom,
    "contact_book": contacts.contact_book, "contact_counts": contacts.contact_counts,
    "names_missing_a_side": contacts.names_missing_a_side,
    "merge_contact_pairs": contacts.merge_contact_pairs,
    "land_contact_pairs": contacts.land_contact_pairs,
    "even_plus_ten": numbers.even_plus_ten, "offset_numbers": numbers.offset_numbers,
    "number_total": numbers.number_total,
    "split_numbers_by_parity": numbers.split_numbers_by_parity,
    "land_number_records": numbers.land_number_records,
    "number_record_errors": numbers.number_record_errors,
    "number_file_totals": numbers.number_file_totals, "parity_totals": numbers.parity_totals,
    "reduce_custom": numbers.reduce_custom, "compact_number_files": numbers.compact_number_files,
    
    
    
    
    "tick_window_counts": ticks.tick_window_counts, "tick_batch_sizes": ticks.tick_batch_sizes,
    "tick_batches": ticks.tick_batches, "tick_timed_panes": ticks.tick_timed_panes,
    "invalid_message_counts": transactions.invalid_message_counts,
    "state_amount_totals": transactions.state_amount_totals,
    "state_mean_amounts": transactions.state_mean_amounts,
    "state_product_counts": transactions.state_product_counts,
    "transaction_fan_out": transactions.transaction_fan_out,
    "state_field_cogroup": transactions.state_field_cogroup,
    "digest_pane_counts": transactions.digest_pane_counts,
    "daily_sales_report": transactions.daily_sales_report,
    "unique_transactions": transactions.unique_transactions,
    "window_batch_sizes_by_key": ticks.window_batch_sizes_by_key,
    "transaction_digest_replay": transactions.transaction_digest_replay,
    "source_hourly_values": ticks.source_hourly_values, "search_files": search.search_files,
    "erase_contacts": erasure.erase_contacts,
}


def _dirs():
    root = data_root()
    return [os.path.join(root, "sf0.001"), os.path.join(root, "odd")]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def txn(request):
    tables = os.path.join(data_root(), request.param)
    msgs = brute.messages(tables)
    return tables, msgs, [m for m in msgs if m["outcome"] == "valid"]


def _close_rows(got, want):
    got, want = sorted(got, key=repr), sorted(want, key=repr)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            assert brute.isclose(a, b) if isinstance(a, float) else a == b, (g, w)


def test_invalid_message_counts(spark, txn):
    tables, msgs, _ = txn
    c = Counter(m["outcome"] for m in msgs)
    got = [tuple(r) for r in transactions.invalid_message_counts(spark, tables).collect()]
    assert sorted(got) == sorted((o, c[o]) for o in ("valid", "not_json", "not_object", "missing_field"))


def test_state_figures(spark, txn):
    tables, _, valid = txn
    g = brute.group(valid, lambda m: m["state"])
    want = []
    for s, v in g.items():
        amts = [m["amount"] for m in v if m["amount"] is not None]
        want.append((s, len(v), len(amts), float(sum(amts))))
    _close_rows([tuple(r) for r in transactions.state_amount_totals(spark, tables).collect()], want)
    means = [(s, sum(a) / len(a)) for s, v in g.items()
             for a in [[m["amount"] for m in v if m["amount"] is not None]] if a]
    _close_rows([tuple(r) for r in transactions.state_mean_amounts(spark, tables).collect()], means)
    sp = brute.group(valid, lambda m: (m["state"], m["product"]))
    _close_rows([tuple(r) for r in transactions.state_product_counts(spark, tables).collect()],
                [(s, p, len(v)) for (s, p), v in sp.items()])


def test_fan_out_and_cogroup(spark, txn):
    tables, _, valid = txn
    got = [tuple(r) for r in transactions.transaction_fan_out(spark, tables).collect()]
    want = [(m["message_id"], m["state"], t, m[t]) for m in valid for t in ("first_name", "product", "city")]
    assert sorted(got) == sorted(want)
    g = brute.group(valid, lambda m: m["state"])
    cg = {r[0]: (r[1], r[2], r[3]) for r in transactions.state_field_cogroup(spark, tables).collect()}
    assert cg == {s: (sorted(m["first_name"] for m in v), sorted(m["product"] for m in v),
                      sorted(m["city"] for m in v)) for s, v in g.items()}


def test_digest_panes(spark, txn):
    tables, _, valid = txn
    delay = dt.timedelta(minutes=10)
    want, want_counts = [], []
    for s, v in brute.group(valid, lambda m: m["state"]).items():
        starts = brute.cut_panes([m["publish_time"] for m in v], delay)
        panes = defaultdict(list)
        for m in v:
            panes[starts[m["publish_time"]]].append(m)
        for p, ms in panes.items():
            p0 = p.replace(tzinfo=None)
            want_counts.append((s, p0, len(ms)))
            want.append((s, p0, (p + delay).replace(tzinfo=None), sorted(m["first_name"] for m in ms),
                         sorted(m["product"] for m in ms), sorted(m["city"] for m in ms)))
    got = [(r[0], r[1], r[2], r[3], r[4], r[5]) for r in
           transactions.transaction_digest_replay(spark, tables).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    counts = [tuple(r) for r in transactions.digest_pane_counts(spark, tables).collect()]
    assert sorted(counts, key=repr) == sorted(want_counts, key=repr)


def test_amount_quantiles_rank_error(spark, txn):
    tables, _, valid = txn
    amounts = defaultdict(list)
    for m in valid:
        if m["amount"] is not None:
            amounts[m["state"]].append(m["amount"])
    rows = transactions.approx_amount_quantiles(spark, tables).collect()
    assert len(rows) == 3 * len(amounts)
    for r in rows:
        vals = sorted(amounts[r["state"]])
        n = len(vals)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r["amount"]]
        assert ranks and any(abs(k - r["q"] * n) <= 0.01 * n + 1 for k in ranks)


def _valid_keyed(tables):
    out = []
    for r in brute.distinct_by(brute.load(tables, "keyed_lines"), "line_id"):
        s = r["line"].rstrip(",")
        if "," not in s:
            continue
        key, v = s.split(",")[0], s.split(",")[1]
        import re
        if re.fullmatch(r"[+-]?[0-9]+", v, flags=re.ASCII) and -2**31 <= int(v) < 2**31:
            out.append((r["path"], key))
    return out


def test_approx_distinct_keys(spark):
    for tables in _dirs():
        pairs = _valid_keyed(tables)
        exact = defaultdict(set)
        for path, key in pairs:
            exact[path].add(key)
            exact[None].add(key)
        got = {r["path"]: r["distinct_keys"] for r in keyed.approx_distinct_keys(spark, tables).collect()}
        assert set(got) == set(exact)
        for path, keys in exact.items():
            assert abs(got[path] - len(keys)) <= 0.05 * len(keys)


def test_approx_top_keys(spark):
    for tables in _dirs():
        counts = Counter(key for _, key in _valid_keyed(tables))
        n = sum(counts.values())
        got = {r["key"]: r["est_lines"] for r in keyed.approx_top_keys(spark, tables).collect()}
        for key, c in counts.items():
            if c >= 0.01 * n:
                assert key in got and abs(got[key] - c) <= 0.05 * c
            if c < 0.005 * n:
                assert key not in got


def test_late_transactions(spark, txn):
    tables, _, valid = txn
    gaps = defaultdict(list)
    for m in valid:
        try:
            sent = dt.datetime.strptime(m["tr_time_str"] or "", "%Y-%m-%d %H:%M:%S")
        except ValueError:
            continue
        arrival = m["publish_time"].replace(tzinfo=None)
        gaps[m["state"]].append((arrival - sent).total_seconds() / 60)
    every = sorted(g for v in gaps.values() for g in v)
    offset = round(every[len(every) // 2] / 15) * 15
    want = {s: (len(v), sum(1 for g in v if g - offset >= 10)) for s, v in gaps.items()}
    got = {r["state"]: (r["messages"], r["late"])
           for r in transactions.late_transaction_counts(spark, tables).collect()}
    assert got == want


@pytest.mark.parametrize("name", ["keyed_totals", "contact_book", "tick_batches", "tick_timed_panes",
                                  "number_record_errors"])
def test_results_do_not_depend_on_partition_count(spark, name):
    tables = os.path.join(data_root(), "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(rows_of_spark(SQL_BACKED[name](spark, tables)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(results[0], results[1])


def test_pane_counts_equal_digest_bag_sizes(spark):
    tables = os.path.join(data_root(), "odd")
    counts = {(r["state"], r["pane_start"]): r["messages"]
              for r in transactions.digest_pane_counts(spark, tables).collect()}
    digest = {(r["state"], r["pane_start"]): (len(r["first_names"]), len(r["products"]), len(r["cities"]))
              for r in transactions.transaction_digest_replay(spark, tables).collect()}
    assert set(counts) == set(digest)
    assert all(digest[k] == (n, n, n) for k, n in counts.items())


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_contact_groups(spark, which):
    tables = os.path.join(data_root(), which)
    pairs = {(r.kind, r.name, r.value) for r in contacts.land_contact_pairs(spark, tables).collect()}
    names = {name for _, name, _ in pairs}
    group = {name: {name} for name in names}
    holders = defaultdict(set)
    for kind, name, value in pairs:
        if name and value:
            holders[kind, value].add(name)
    for linked in holders.values():
        merged = set().union(*(group[name] for name in linked))
        group.update(dict.fromkeys(merged, merged))
    want = sorted((name, min(group[name], key=str.encode), len(group[name])) for name in names)
    assert sorted(tuple(r) for r in contacts.contact_groups(spark, tables).collect()) == want


def test_contact_groups_follow_chains(spark):
    # Contacts made up for the test: a chain over both kinds, and empty fields.
    rows = [("email", "d", "1"), ("email", "c", "1"), ("phone", "c", "2"), ("phone", "b", "2"), ("email", "e", "2"),
            ("email", "", "1"), ("phone", "f", ""), ("phone", "g", ""), ("phone", "g", "")]
    got = contacts.groups_from(spark.createDataFrame(rows, "kind string, name string, value string")).collect()
    assert sorted(tuple(r) for r in got) == [("", "", 1), ("b", "b", 3), ("c", "b", 3), ("d", "b", 3), ("e", "e", 1),
                                             ("f", "f", 1), ("g", "g", 1)]


def test_sales_report_without_messages(spark):
    none = spark.createDataFrame([], "tr_time_str string, state string, product string, amount double")
    assert [tuple(r) for r in transactions.sales_report_from(none).collect()] == [("all", None, None, None, 0, 0.0)]


def test_batch_sizes_by_source_equal_tick_batches(spark):
    tables = os.path.join(data_root(), "odd")
    got = ticks.window_batch_sizes_by_key(spark, tables, "source", length="1 second")
    assert rows_of_spark(got) == rows_of_spark(ticks.tick_batch_sizes(spark, tables))


def _plain_clean(value, upper=False):
    if not isinstance(value, str):
        return None
    value = re.sub("[a-z]", lambda m: m[0].upper(), value) if upper else value
    value = value.strip(" \t\n\x0b\f\r")
    for size in range(1, len(value) // 10 + 1):
        if len(value) % size == 0 and value[:size] * (len(value) // size) == value:
            return value[:size]
    return value or None


def _plain_amount(value):
    if isinstance(value, str):
        value = float(value) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value) else None
    number = isinstance(value, (int, float)) and not isinstance(value, bool) and abs(value) < float("inf")
    return float(value) if number else None


def test_clean_transactions(spark, txn):
    tables, _, valid = txn
    want = []
    for m in valid:
        sent = json.loads(m["payload"])
        want.append((m["message_id"], *(_plain_clean(sent.get(f), f == "state") for f in ("first_name", "last_name", "state", "product", "city")),
                     _plain_amount(sent.get("amount"))))
    got = [(r.message_id, *r[2:]) for r in transactions.clean_transactions(spark, tables).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
