"""Streaming jobs: drained results equal batch results, and a stop and
restart neither loses nor repeats input."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, data_root, rows_of_spark
from keyloom import streaming as S
from keyloom.functions.render import render_groups
from keyloom.plans import contacts, keyed, numbers, ticks, transactions
from keyloom.session import table_path
from keyloom.sources.sinks import write_panes
from keyloom.streaming import jobs, live_panes, versions
from keyloom.streaming.common import run_to_end, write_batch


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_root(), "sf0.001")


def test_live_panes_equal_replay(spark, tables):
    assert rows_of_spark(S.transaction_digest(spark, tables)) == \
        rows_of_spark(transactions.transaction_digest_replay(spark, tables))
    assert rows_of_spark(S.stream_tick_panes(spark, tables)) == rows_of_spark(ticks.tick_timed_panes(spark, tables))


def _split(spark, tables, name, parts, folder):
    """Write a table as ``parts`` files, each with some rows of the next one repeated."""
    df = spark.read.parquet(table_path(tables, name))
    with_part = df.withColumn("__p", F.pmod(F.xxhash64(*df.columns[:1]), F.lit(parts)))
    for p in range(parts):
        chunk = with_part.where(F.col("__p").isin(p, (p + 1) % parts)).drop("__p") if p == 0 else \
            with_part.where(F.col("__p") == p).drop("__p")
        chunk.coalesce(1).write.parquet(os.path.join(folder, f"part{p}"))
    return [os.path.join(folder, f"part{p}") for p in range(parts)]


def _land(src_dir, chunk_dir, p):
    for f in os.listdir(chunk_dir):
        if f.endswith(".parquet"):
            os.link(os.path.join(chunk_dir, f), os.path.join(src_dir, f"p{p}-{f}"))


def test_keyed_totals_restart(spark, tables, scratch):
    chunks = _split(spark, tables, "keyed_lines", 3, os.path.join(scratch, "chunks"))
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    _land(src, chunks[0], 0)
    run_to_end(jobs.run_stream_keyed(spark, src, out, ck, max_files_per_trigger=1))
    partial = jobs.keyed_view(spark, out).agg(F.sum("lines")).first()[0]
    for p in (1, 2):
        _land(src, chunks[p], p)
    run_to_end(jobs.run_stream_keyed(spark, src, out, ck, max_files_per_trigger=1))
    view = jobs.keyed_view(spark, out)
    want = keyed.keyed_totals(spark, tables)
    assert rows_of_spark(view.select("key", "total")) == rows_of_spark(want)
    assert partial < view.agg(F.sum("lines")).first()[0]


def test_resumed_contact_book(spark, tables, scratch):
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    chunks, sources = {}, {}
    for table in ("email_lines", "phone_lines"):
        chunks[table] = _split(spark, tables, table, 2, os.path.join(scratch, table))
        sources[table] = os.path.join(scratch, f"src-{table}")
        os.makedirs(sources[table])
    for p in (1, 0):
        for table, src in sources.items():
            _land(src, chunks[table][p], p)
        run_to_end(jobs.run_stream_contact_book(spark, *sources.values(), out, ck))
    assert rows_of_spark(jobs.contact_book_view(spark, out)) == rows_of_spark(contacts.contact_book(spark, tables))


def _land_in_time_order(spark, tables, table, ts, src, part):
    """Land the earlier (0) or the later (1) half of a table."""
    rows = spark.read.parquet(table_path(tables, table))
    middle = rows.agg(F.percentile_approx(F.unix_micros(ts), 0.5)).first()[0]
    late = F.coalesce(F.unix_micros(ts) >= middle, F.lit(False))
    rows.where(late if part else ~late).coalesce(1).write.parquet(os.path.join(src, f"part{part}"))


def test_resumed_tick_panes(spark, tables, scratch):
    src, out, ck = (os.path.join(scratch, x) for x in ("src", "out", "ck"))
    for part in (0, 1):
        _land_in_time_order(spark, tables, "seq_ticks", "ts", src, part)
        run_to_end(jobs.run_stream_tick_panes(spark, os.path.join(src, "part*"), out, ck))
    assert rows_of_spark(jobs.tick_panes_view(spark, out, ck)) == rows_of_spark(ticks.tick_timed_panes(spark, tables))


def _shuffles(plan) -> int:
    """The shuffles of a plan, without those of the cached rows that it reads."""
    children = plan.children()
    return (plan.nodeName() == "Exchange") + sum(_shuffles(children.apply(i)) for i in range(children.size()))


def test_elements_are_dealt_by_pane_once(spark, tables, scratch, monkeypatch):
    shuffles = {}

    def write(rows, root, batch_id):
        shuffles[os.path.basename(root)] = _shuffles(rows._jdf.queryExecution().executedPlan())
        write_batch(rows, root, batch_id)

    for module in (live_panes, versions):
        monkeypatch.setattr(module, "write_batch", write)
    run_to_end(jobs.run_transaction_digest(spark, table_path(tables, "txn_messages"), os.path.join(scratch, "out"), os.path.join(scratch, "ck")))
    assert shuffles["panes"] == shuffles["waiting"] == 0


def test_closed_panes_are_cut_once(spark, tables, scratch, monkeypatch):
    out, ck = (os.path.join(scratch, x) for x in ("out", "ck"))
    run_to_end(jobs.run_transaction_digest(spark, table_path(tables, "txn_messages"), out, ck))
    plans = []

    def write(lines, path, shards):
        plans.append(lines._jdf.queryExecution().executedPlan().toString())
        write_panes(lines, path, shards)

    monkeypatch.setattr(jobs, "write_panes", write)
    jobs.close_digest(spark, out, ck)
    assert len(plans) == 1 and "MapInPandas" not in plans[0]
    closed = spark.read.parquet(os.path.join(out, "panes", "batch_id=-1")).select(render_groups("state", *transactions.DIGEST_BAGS))
    assert sorted(map(tuple, closed.collect())) == sorted(map(tuple, spark.read.text(os.path.join(out, "lines", "batch_id=-1")).collect())) != []


def test_resumed_digest_reopens_closed_panes(spark, tables, scratch):
    src, out, ck = (os.path.join(scratch, x) for x in ("src", "out", "ck"))
    for part in (0, 1):
        _land_in_time_order(spark, tables, "txn_messages", "publish_time", src, part)
        run_to_end(jobs.run_transaction_digest(spark, os.path.join(src, "part*"), out, ck))
        jobs.close_digest(spark, out, ck)
    assert rows_of_spark(jobs.digest_view(spark, out)) == rows_of_spark(transactions.transaction_digest_replay(spark, tables))


def test_strict_number_total_fails(spark, scratch):
    # A bad record made up for the test.
    files = spark.createDataFrame([(1, "a", "1,\nx,\n")], "file_id bigint, path string, body string")
    files.write.parquet(table_path(scratch, "number_files"))
    assert jobs.stream_number_total(spark, scratch).first().total == 1
    with pytest.raises(Exception, match="invalid record"):
        jobs.stream_number_total(spark, scratch, strict=True)


STREAM_SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
                              "keyloom", "streaming")


def test_state_totals_equal_batch(spark, tables, scratch):
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    run_to_end(jobs.run_stream_state_totals(spark, table_path(tables, "txn_messages"), out, ck))
    st = transactions.state_amount_totals(spark, tables).select("state", "messages", "amount_total")
    assert_same_rows(rows_of_spark(jobs.state_totals_view(spark, out)), rows_of_spark(st))


def test_live_window_counts_equal_batch(spark, tables):
    assert rows_of_spark(S.stream_tick_window_counts(spark, tables)) == \
        rows_of_spark(ticks.tick_window_counts(spark, tables))


def test_busy_key_fires_on_time_across_batches(spark, scratch):
    import datetime as dt
    from keyloom.operators.panes import pane_starts
    # A made-up source ticking every 4 minutes for 3 hours never goes quiet for
    # the 10-minute pane length; its ticks land as three time-ordered files.
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(i, "busy", i, base + dt.timedelta(minutes=4 * i)) for i in range(45)]
    src = os.path.join(scratch, "src")
    for part in range(3):
        chunk = rows[part * 15:(part + 1) * 15]
        spark.createDataFrame(chunk, "tick_id bigint, source string, seq bigint, ts timestamp") \
            .coalesce(1).write.parquet(os.path.join(src, f"part{part}"))
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    run_to_end(jobs.run_stream_tick_panes(spark, os.path.join(src, "part*"), out, ck, lateness_seconds=0,
                                          max_files_per_trigger=1))
    fired = jobs.tick_panes_view(spark, out)
    assert fired.count() >= 10
    everything = jobs.tick_panes_view(spark, out, ck)
    df = spark.createDataFrame(rows, "tick_id bigint, source string, seq bigint, ts timestamp")
    want = sorted({r["pane_start"] for r in pane_starts(df, "source", "ts", 600).collect()})
    got = sorted(r["pane_start"] for r in everything.collect())
    assert got == want
    assert sorted(t for r in everything.collect() for t in r["tick_ids"]) == list(range(45))


def test_read_messages_from_json_lines(spark, scratch):
    import json
    from keyloom.sources.messages import read_messages
    # Messages made up for the test, one of them without a required field.
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    msgs = [{"message_id": "1", "publish_time": "2026-03-02T00:00:00Z",
             "payload": json.dumps({"first_name": "Ana", "state": "CA", "product": "p", "city": "c"})},
            {"message_id": "2", "publish_time": "2026-03-02T00:01:00Z",
             "payload": json.dumps({"first_name": "Bo", "state": "NY"})}]
    with open(os.path.join(src, "m.json"), "w") as fh:
        fh.write("\n".join(json.dumps(m) for m in msgs) + "\n")
    stream = read_messages(spark, src, "json",
                           schema="message_id string, publish_time timestamp, payload string")
    out = os.path.join(scratch, "out")
    run_to_end(jobs.run_land_transaction_messages(spark, stream, out, os.path.join(scratch, "ck")))
    assert [(r.message_id, r.state) for r in jobs.landed_messages_view(spark, out).collect()] == [("1", "CA")]
    bad = spark.read.parquet(os.path.join(out, "quarantine")).collect()
    assert [(r.message_id, r.reason) for r in bad] == [("2", "missing_field")]


def _ticks_with_an_old_file(spark, src):
    """Five made-up files of 20 ticks, one per trigger; the fourth is a day older than the rest."""
    import datetime as dt
    base = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)
    for part in range(5):
        at = base + dt.timedelta(hours=part, days=-1 if part == 3 else 0)
        rows = [(part * 20 + i, f"s{i % 2}", i, at + dt.timedelta(seconds=i)) for i in range(20)]
        spark.createDataFrame(rows, "tick_id bigint, source string, seq bigint, ts timestamp") \
            .coalesce(1).write.parquet(os.path.join(src, f"part{part}"))
    return spark.read.parquet(os.path.join(src, "part*"))


def test_late_files_are_counted(spark, scratch):
    src = os.path.join(scratch, "src")
    given = _ticks_with_an_old_file(spark, src)
    out = os.path.join(scratch, "counts")
    run_to_end(jobs.run_stream_tick_window_counts(spark, os.path.join(src, "part*"), out,
                                                  os.path.join(scratch, "ck1"), max_files_per_trigger=1))
    want = given.groupBy("source", F.window("ts", "1 second").alias("w")).count()
    assert rows_of_spark(jobs.tick_window_counts_view(spark, out)) == \
        rows_of_spark(want.select("source", "w.start", "w.end", "count"))
    out, ck = os.path.join(scratch, "panes"), os.path.join(scratch, "ck2")
    run_to_end(jobs.run_stream_tick_panes(spark, os.path.join(src, "part*"), out, ck, max_files_per_trigger=1))
    kept = jobs.tick_panes_view(spark, out, ck).select(F.explode("tick_ids").alias("id"))
    assert sorted(r.id for r in kept.collect()) == list(range(100))


def test_a_query_at_its_time_limit_raises(spark, tables, scratch):
    query = jobs.run_stream_keyed(spark, table_path(tables, "keyed_lines"),
                                  os.path.join(scratch, "out"), os.path.join(scratch, "ck"))
    with pytest.raises(TimeoutError):
        run_to_end(query, timeout_seconds=0.001)


def test_idle_stream_fires_its_pane_by_the_clock(spark, scratch):
    import time
    src, out, ck = (os.path.join(scratch, x) for x in ("src", "out", "ck"))
    spark.sql("SELECT 1L AS tick_id, 'a' AS source, 1L AS seq, timestamp'2026-03-02 00:00:00' AS ts").write.parquet(src)
    query = jobs.run_stream_tick_panes(spark, src, out, ck, delay_seconds=2, available_now=False)
    try:
        end = time.time() + 60
        while time.time() < end and not jobs.tick_panes_view(spark, out).count():
            time.sleep(1)
    finally:
        query.stop()
    assert [r.tick_ids for r in jobs.tick_panes_view(spark, out).collect()] == [[1]]


@pytest.mark.parametrize("lateness", [0, 10**8])
def test_panes_do_not_depend_on_the_order_of_arrival(spark, scratch, lateness):
    import datetime as dt
    import random
    from keyloom.operators.panes import timed_panes
    # Made-up ticks of a busy and a quiet source.  Within the allowed lateness files may come in any
    # order; beyond it, ticks of a pane that has fired still land in it.
    draw, base = random.Random(4), dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(i, draw.choice("aab"), base + dt.timedelta(seconds=draw.randrange(20_000))) for i in range(300)]
    files = [rows[i::4] for i in range(4)]
    if not lateness:
        rows = [(i, "a", base + dt.timedelta(minutes=m)) for i, m in enumerate((0, 5, 30, 7, 31, 3, 60))]
        files = [[r] for r in rows]
    schema, src = "tick_id bigint, source string, ts timestamp", os.path.join(scratch, "src")
    for i, part in enumerate(files):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    run_to_end(jobs.run_stream_tick_panes(spark, os.path.join(src, "part*"), out, ck, lateness_seconds=lateness, max_files_per_trigger=1))
    want = timed_panes(spark.createDataFrame(rows, schema), "source", "ts", 600, {"tick_ids": "tick_id"})
    assert rows_of_spark(jobs.tick_panes_view(spark, out, ck)) == rows_of_spark(want)
    assert (jobs.tick_panes_view(spark, out).count() > 0) == (not lateness)


def _split_ticks(spark, tables, folder, parts):
    spark.read.parquet(table_path(tables, "seq_ticks")).repartition(parts).write.parquet(folder)


def test_tick_batches_leave_when_full_and_when_their_window_closes(spark, tables, scratch):
    src, out, ck = (os.path.join(scratch, x) for x in ("src", "out", "ck"))
    _split_ticks(spark, tables, src, 3)
    run_to_end(jobs.run_stream_tick_batches(spark, src, out, ck, batch_size=10, max_files_per_trigger=1))
    assert jobs.tick_batches_view(spark, out).count() > 0
    found = jobs.tick_batches_view(spark, out, ck).persist()
    given = spark.read.parquet(table_path(tables, "seq_ticks")).where("ts is not null").select("source", F.window("ts", "1 second").start.alias("w"), "tick_id").distinct()
    assert rows_of_spark(found.select("source", "window_start", F.explode("tick_ids"))) == rows_of_spark(given)
    assert found.where("size <> size(tick_ids) or size > 10").count() == 0


def test_late_ticks_of_closed_windows_are_handed_on(spark, scratch):
    import datetime as dt
    # Made-up ticks, one file each; the third comes an hour after its window closed.
    base, src = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc), os.path.join(scratch, "src")
    for i, second in enumerate((0, 7200, 0, 7200)):
        spark.createDataFrame([(i, "a", base + dt.timedelta(seconds=second))], "tick_id bigint, source string, ts timestamp").coalesce(1).write.parquet(f"{src}/part{i}")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    run_to_end(jobs.run_stream_tick_batches(spark, f"{src}/part*", out, ck, lateness="1 hour", max_files_per_trigger=1))
    assert sorted(r.tick_ids for r in jobs.tick_batches_view(spark, out).collect()) == [[0], [2]]
    assert sorted(r.tick_ids for r in jobs.tick_batches_view(spark, out, ck).collect()) == [[0], [1, 3], [2]]


def test_longest_lines_stay_current(spark, scratch):
    # Made-up files, one per trigger; the second beats the first, the third ties with it.
    src, out, ck = (os.path.join(scratch, x) for x in ("src", "out", "ck"))
    seen = []
    for i, body in enumerate(("a b\nc", "a b c\n\nx", "d e f\r\ng h i", None, "z")):
        spark.createDataFrame([(i, "p", body)], "file_id bigint, path string, body string").coalesce(1).write.parquet(f"{src}/part{i}")
        run_to_end(jobs.run_stream_longest_lines(spark, f"{src}/part*", out, ck))
        seen.append(sorted(r.line for r in jobs.longest_lines_view(spark, out).collect()))
    assert seen == [["a b"], ["a b c"], *[["a b c", "d e f", "g h i"]] * 3]


def test_merged_tables_keep_few_files_and_all_rows(spark, scratch):
    from keyloom.streaming.versions import MergedTable
    root = os.path.join(scratch, "table")
    table = MergedTable(root, "id bigint", fan_in=3, grace=2)
    for i in range(20):
        before = table.read(spark)
        table.append(spark.range(i * 5, i * 5 + 5).coalesce(1), i)
        if i % 6 == 5:  # the last batch again, as after a stop
            table = MergedTable(root, "id bigint", fan_in=3, grace=2)
            table.append(spark.range(i * 5, i * 5 + 5).coalesce(1), i)
        assert before.count() == i * 5  # a reader that began before still finds its files
        assert sorted(r.id for r in table.read(spark).collect()) == list(range(i * 5 + 5))
    assert len(table._folders(spark)) <= 6
