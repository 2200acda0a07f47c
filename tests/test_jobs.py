"""Whole jobs: inputs in, output folders and quarantines out."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from table_checks import data_root
from keyloom.plans import contacts, erasure, keyed, numbers, search, ticks, transactions
from keyloom.session import table_path


def _lines(spark, path):
    return sorted(r["value"] for r in spark.read.text(path, lineSep="\n").collect())


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_root(), "sf0.001")


def test_keyed_totals_job(spark, tables, scratch):
    out, quar = os.path.join(scratch, "out"), os.path.join(scratch, "bad")
    keyed.run_keyed_totals(spark, table_path(tables, "keyed_lines"), out, quar)
    want = sorted(f"{r['key']}: {r['total']}" for r in keyed.keyed_totals(spark, tables).collect())
    assert _lines(spark, out) == want
    bad = spark.read.parquet(quar)
    assert bad.count() > 0 and set(bad.columns) >= {"line_id", "line"}


def test_keyed_means_job_prints_java_doubles(spark, tables, scratch):
    out = os.path.join(scratch, "out")
    keyed.run_keyed_means(spark, table_path(tables, "keyed_lines"), out)
    lines = _lines(spark, out)
    assert lines and all(": " in ln and ("." in ln.split(": ")[1] or "E" in ln) for ln in lines)


def test_strict_option_fails_on_bad_line(spark, tables, scratch):
    with pytest.raises(Exception):
        keyed.run_keyed_totals(spark, table_path(tables, "keyed_lines"), os.path.join(scratch, "o"),
                               strict=True)


def test_number_jobs(spark, tables, scratch):
    src = table_path(tables, "number_files")
    numbers.run_even_plus_ten(spark, src, os.path.join(scratch, "e10"), os.path.join(scratch, "q"))
    want = sorted(str(r["value"]) for r in numbers.even_plus_ten(spark, tables).collect())
    assert _lines(spark, os.path.join(scratch, "e10")) == want
    q = spark.read.parquet(os.path.join(scratch, "q"))
    assert {"file_id", "record_no"} <= set(q.columns)
    numbers.run_offset_numbers(spark, src, os.path.join(scratch, "off"), adder=-7)
    assert len(_lines(spark, os.path.join(scratch, "off"))) == numbers.offset_numbers(spark, tables).count()
    numbers.run_number_total(spark, src, os.path.join(scratch, "tot"))
    assert _lines(spark, os.path.join(scratch, "tot")) == [str(numbers.number_total(spark, tables).first()[0])]
    numbers.run_split_numbers_by_parity(spark, src, os.path.join(scratch, "even"), os.path.join(scratch, "odd"))
    evens = [int(v) for v in _lines(spark, os.path.join(scratch, "even"))]
    odds = [int(v) for v in _lines(spark, os.path.join(scratch, "odd"))]
    assert all(v % 2 == 0 for v in evens) and all(v % 2 == 1 for v in odds)
    assert len(evens) + len(odds) == numbers.land_number_records(spark, tables).count()


def test_number_job_on_raw_record_files(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    # Record files made up for the test; 'x' is a deliberately bad record.
    with open(os.path.join(src, "a.txt"), "w") as fh:
        fh.write("1,\n2,\n-3,\nx,\n")
    with open(os.path.join(src, "b.txt"), "w") as fh:
        fh.write("10,\n+4")
    out = os.path.join(scratch, "out")
    numbers.run_offset_numbers(spark, src, out, 10, input_format="files")
    assert sorted(int(v) for v in _lines(spark, out)) == [7, 11, 12, 14, 20]


def test_large_raw_files_are_split(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w") as fh:
        fh.writelines(f"{i},\n" for i in range(20_000))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        out = numbers.run_number_total(spark, src, os.path.join(scratch, "total"), input_format="files")
        assert numbers.file_records(spark, src).rdd.getNumPartitions() > 2
        assert out.first().total == sum(range(20_000))
        even, odd = os.path.join(scratch, "even"), os.path.join(scratch, "odd")
        numbers.run_split_numbers_by_parity(spark, src, even, odd, input_format="files")
        assert sorted(map(int, _lines(spark, odd))) == list(range(1, 20_000, 2))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_land_jobs_rerun_without_duplicates(spark, tables, scratch):
    t, q = os.path.join(scratch, "t"), os.path.join(scratch, "q")
    for _ in range(2):
        keyed.run_land_keyed_pairs(spark, table_path(tables, "keyed_lines"), t, q)
    assert spark.read.parquet(t).count() == keyed.land_keyed_pairs(spark, tables).count()
    for _ in range(2):
        numbers.run_land_number_records(spark, table_path(tables, "number_files"), t + "n", q + "n")
    assert spark.read.parquet(t + "n").count() == numbers.land_number_records(spark, tables).count()
    for _ in range(2):
        contacts.run_land_contact_pairs(spark, table_path(tables, "email_lines"),
                                        table_path(tables, "phone_lines"), t + "c", q + "c")
    assert spark.read.parquet(t + "c").count() == contacts.land_contact_pairs(spark, tables).count()


def test_contact_jobs(spark, tables, scratch):
    out, merged = os.path.join(scratch, "book"), os.path.join(scratch, "merged")
    contacts.run_contact_book(spark, table_path(tables, "email_lines"), table_path(tables, "phone_lines"),
                              out, os.path.join(scratch, "q"))
    lines = _lines(spark, out)
    assert len(lines) == contacts.contact_book(spark, tables).count()
    assert all(ln.count(" : [") == 2 for ln in lines)
    contacts.run_merge_contact_pairs(spark, table_path(tables, "email_lines"),
                                     table_path(tables, "phone_lines"), merged)
    assert len(_lines(spark, merged)) == contacts.merge_contact_pairs(spark, tables).count()


def test_digest_replay_job(spark, tables, scratch):
    out = os.path.join(scratch, "digest")
    transactions.run_transaction_digest_replay(spark, table_path(tables, "txn_messages"), out,
                                               os.path.join(scratch, "q"))
    lines = _lines(spark, out)
    assert len(lines) == transactions.digest_pane_counts(spark, tables).count()
    assert all(ln.count(" : [") == 3 for ln in lines)
    q = spark.read.parquet(os.path.join(scratch, "q"))
    bad = transactions.decoded(spark, tables).where(~F.col("valid"))
    assert sorted(r.message_id for r in q.collect()) == sorted(r.message_id for r in bad.collect())


def test_window_batch_sizes_job(spark, scratch):
    from keyloom.plans import ticks
    # Value as epoch milliseconds: ten 1-second windows, the short batch in the first.
    sizes = ticks.window_batch_sizes(spark, timestamp=F.timestamp_millis(F.col("value")))
    assert sorted(r["size"] for r in sizes.collect()) == [99] + [100] * 99
    out = os.path.join(scratch, "sizes")
    ticks.run_window_batch_sizes(spark, out)
    clock = [int(v) for v in _lines(spark, out)]
    assert sum(clock) == 9999 and max(clock) <= 100


def test_fan_out_job(spark, tables, scratch):
    paths = {t: os.path.join(scratch, t) for t in ("first_name", "product", "city")}
    transactions.run_transaction_fan_out(spark, table_path(tables, "txn_messages"), paths)
    n = transactions.valid_messages(spark, tables).count()
    assert all(spark.read.parquet(p).count() == n for p in paths.values())


def test_digest_stream_writes_pane_lines(spark, tables, scratch):
    from keyloom.streaming import jobs
    from keyloom.streaming.common import run_to_end
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    run_to_end(jobs.run_transaction_digest(spark, table_path(tables, "txn_messages"), out, ck))
    jobs.close_digest(spark, out, ck)
    lines = spark.read.text(os.path.join(out, "lines"), lineSep="\n").count()
    assert lines == jobs.digest_view(spark, out).count() == transactions.digest_pane_counts(spark, tables).count()


def _write(folder, name, text_body):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text_body)
    return os.path.join(folder, name)


def test_keyed_jobs_on_plain_text_sample(spark, scratch):
    src = _write(os.path.join(scratch, "in"), "wordkeys.txt",
                 "cat,1\ndog,5\ncat,5\nand,1\njump,3\nand,2\ncat,9\ntree,2\ndog,2\nand,6\n")
    keyed.run_keyed_totals(spark, src, os.path.join(scratch, "totals"), input_format="text")
    assert _lines(spark, os.path.join(scratch, "totals")) == [
        "and: 9", "cat: 15", "dog: 7", "jump: 3", "tree: 2"]
    keyed.run_keyed_means(spark, src, os.path.join(scratch, "means"), input_format="text")
    assert _lines(spark, os.path.join(scratch, "means")) == [
        "and: 3.0", "cat: 5.0", "dog: 3.5", "jump: 3.0", "tree: 2.0"]


def test_contact_jobs_on_plain_text_sample(spark, scratch):
    emails = _write(os.path.join(scratch, "e"), "emails.txt",
                    "amy,amy@example.com\ncarl,carl@example.com\njulia,julia@example.com\n"
                    "carl,carl@email.com\n")
    phones = _write(os.path.join(scratch, "p"), "phones.txt",
                    "amy,111-222-3333\njames,222-333-4444\namy,333-444-5555\ncarl,444-555-6666\n")
    contacts.run_contact_book(spark, emails, phones, os.path.join(scratch, "book"), input_format="text")
    assert _lines(spark, os.path.join(scratch, "book")) == [
        "amy : [amy@example.com] : [111-222-3333, 333-444-5555]",
        "carl : [carl@email.com, carl@example.com] : [444-555-6666]",
        "james : [] : [222-333-4444]",
        "julia : [julia@example.com] : []",
    ]
    contacts.run_merge_contact_pairs(spark, emails, phones, os.path.join(scratch, "merged"),
                                     input_format="text")
    merged = _lines(spark, os.path.join(scratch, "merged"))
    assert len(merged) == 8 and "amy : 111-222-3333" in merged


def test_compacted_number_files(spark, scratch):
    # Record files made up for the test; the first two are of one day.
    rows = [(1, "2026-03-02 00:00:00", "+12,\n007,\nx,\n"), (2, "2026-03-02 23:59:59", "-0"), (3, "2026-03-03 00:00:00", "5,\n"),
            (3, "2026-03-03 00:00:00", "5,\n"), (4, "2026-03-04 00:00:00", None)]
    src, out, bad = (os.path.join(scratch, x) for x in ("src", "out", "bad"))
    files = spark.createDataFrame(rows, "file_id bigint, written_at string, body string")
    files.withColumn("written_at", F.to_timestamp("written_at")).write.parquet(src)
    for _ in range(2):
        got = numbers.run_compact_number_files(spark, src, out, bad)
        assert sorted((str(r.day), r.value) for r in got.collect()) == [
            ("2026-03-02", 0), ("2026-03-02", 7), ("2026-03-02", 12), ("2026-03-03", 5)]
    assert [(r.file_id, r.record_no, r.record) for r in spark.read.parquet(bad).collect()] == [(1, 3, "x")]
    spark.read.parquet(src).where("body is null").write.parquet(f"{src}-empty")
    assert numbers.run_compact_number_files(spark, f"{src}-empty", f"{out}-empty").count() == 0


def test_clean_transactions_job_reports_changes(spark, scratch):
    # Made-up messages, with damaged values.
    sent = ['{"first_name":"Ann","state":" tx ","product":"' + "ab" * 12 + '","city":7,"amount":"512.20"}',
            '{"first_name":" ","state":"TX","product":"ab","city":"Waco","amount":true}',
            '{"first_name":"Bo","last_name":null,"state":"TX","product":"aaaaaaaaa","city":"x\\nx","amount":-3}', '{"state":1}']
    rows = spark.createDataFrame([(f"m{i}", x.encode()) for i, x in enumerate([*sent, sent[0]][:4])], "message_id string, payload binary")
    path = os.path.join(scratch, "in")
    rows.unionAll(rows.limit(1)).withColumn("publish_time", F.timestamp_seconds(F.lit(0))).write.parquet(path)
    table, bad, report = (os.path.join(scratch, x) for x in ("table", "bad", "report"))
    found = {r.message_id: tuple(r[2:]) for r in transactions.run_clean_transactions(spark, path, table, bad, report).collect()}
    assert found == {"m0": ("Ann", None, "TX", "ab", None, 512.2), "m1": (None, None, "TX", "ab", "Waco", None), "m2": ("Bo", None, "TX", "aaaaaaaaa", "x\nx", -3.0)}
    assert [(r.message_id, bytes(r.payload).decode()) for r in spark.read.parquet(bad).collect()] == [("m3", sent[3])]
    counts = {r.field: (r.changed, r.emptied) for r in spark.read.parquet(report).collect()}
    assert counts == {"first_name": (0, 1), "last_name": (0, 0), "state": (1, 0), "product": (1, 0), "city": (0, 1), "amount": (1, 1)}


def test_search_files_job(spark, scratch):
    path = os.path.join(scratch, "in")
    spark.createDataFrame([(1, "a b a"), (1, "a b a"), (2, "b\nc"), (3, " "), (4, None), (5, "A")], "file_id long, body string").write.parquet(path)
    found = search.run_search_files(spark, path, os.path.join(scratch, "out"), ["a c", "b b", "b b", "none", " "]).collect()
    assert {(r.search, r.file_id) for r in found} == {("a c", 1), ("a c", 2), ("b b", 1), ("b b", 2)}
    assert len(found) == 4 and search.matches_from(spark.read.parquet(path), []).count() == 0


def test_hourly_values_fill_long_gaps(spark, scratch):
    path = os.path.join(scratch, "in")
    rows = [(1, "a", 5, 10), (2, "a", 3, 10), (2, "a", 3, 10), (3, "a", 9, 3599), (4, "a", 7, 3600 * 2500), (5, "b", 1, -1), (6, "b", None, 5), (7, "b", 2, None)]
    spark.createDataFrame(rows, "tick_id long, source string, seq long, s long").select("*", F.timestamp_seconds("s").alias("ts")).write.parquet(path)
    found = ticks.run_source_hourly_values(spark, path, os.path.join(scratch, "out")).withColumn("h", F.unix_seconds("hour") / 3600)
    rows = {(r.source, int(r.h)): (r.ticks, r.first_value, r.highest, r.lowest, r.last_value) for r in found.collect()}
    assert len(rows) == found.count() == 2502
    assert rows["a", 0] == (3, 5, 9, 3, 9) and rows["a", 2500] == (1, 7, 7, 7, 7) and rows["b", -1] == (1, 1, 1, 1, 1)
    assert all(rows["a", h] == (0, 9, 9, 9, 9) for h in range(1, 2500))


def test_erasure_replaces_both_tables_at_once(spark, scratch):
    # Made-up contacts.
    emails = ["FrontDesk,x", "amy,frontdesk.12@example.com", "frontdesk", "frontdesks,x", "frontdesk\u00eb,x", "frontdesk\u0308,x", "\u0661frontdesk", "amy,_frontdesk_", "", "amy,b", "amy,b"]
    phones = ["bob,1", "a.b,2", "axb,3"]
    paths = [os.path.join(scratch, x) for x in ("emails", "phones")]
    for path, lines in zip(paths, (emails, phones)):
        rows = [(min(i, 9), "p", i, x) for i, x in enumerate(lines)]
        spark.createDataFrame([*rows, rows[0]], "line_id long, path string, line_no int, line string").write.parquet(path)
    store = os.path.join(scratch, "store")
    held = erasure.run_erase_contacts(spark, *paths, store, ["frontdesk", ""])
    assert sorted(r.line for r in held["email_lines"].collect()) == sorted([*emails[3:7], *emails[8:]])
    assert sorted(r.line for r in held["phone_lines"].collect()) == sorted([*phones, phones[0]])
    assert sorted((r.source, r.line_id) for r in held["erased"].collect()) == [("email_lines", i) for i in (0, 1, 2, 7)]
    # A run that stopped before its mark appeared has left files, which count for nothing.
    torn = os.path.join(store, "email_lines", "batch_id=1")
    spark.createDataFrame([(77, "torn", 1, "x")], "line_id long, path string, line_no int, line string").write.parquet(torn)
    assert erasure.contact_store(spark, *paths, store).latest(spark)["email_lines"].where("line_id = 77").count() == 0
    held = erasure.run_erase_contacts(spark, *paths, store, ["a.b"])
    assert sorted(r.line for r in held["phone_lines"].collect()) == ["axb,3", "bob,1", "bob,1"] and held["erased"].count() == 5
    assert held["email_lines"].where("line_id = 77").count() == 0
