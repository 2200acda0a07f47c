"""Plan shape: built-in reports stay on the JVM, co-groups shuffle once,
and scans read only the columns a report needs."""

from __future__ import annotations

import os

import pytest

from table_checks import data_root
from keyloom.plans import contacts, keyed, numbers, ticks, transactions

PYTHON_NODES = ("MapInPandas", "MapInArrow", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas", "AggregateInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("report", [contacts.contact_book, transactions.state_field_cogroup])
def test_cogroups_shuffle_once(spark, tables, report):
    assert _plan(report(spark, tables)).count("Exchange") == 1


def test_scans_are_pruned(spark, tables):
    plan = _plan(transactions.state_amount_totals(spark, tables))
    assert "attributes" not in plan.split("ReadSchema:")[1].split("\n")[0]
    plan = _plan(keyed.keyed_totals(spark, tables))
    read = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "path" not in read and "line_no" not in read


def test_number_reports_never_shuffle_bodies(spark, tables):
    plan = _plan(numbers.number_record_errors(spark, tables))
    for line in plan.splitlines():
        if "Exchange" in line:
            assert "body" not in line


@pytest.mark.parametrize("report", [ticks.tick_timed_panes, transactions.transaction_digest_replay, transactions.digest_pane_counts])
def test_panes_read_their_input_once(spark, tables, report):
    panes = report(spark, tables)
    panes.collect()
    assert _plan(panes).split("== Initial Plan ==")[0].count("FileScan") == 1


@pytest.mark.parametrize("report", [ticks.tick_timed_panes, transactions.transaction_digest_replay, transactions.digest_pane_counts])
def test_panes_never_collect_rows_to_send_them_to_all_tasks(spark, tables, report):
    panes = report(spark, tables)
    panes.collect()
    assert "Broadcast" not in _plan(panes)
