"""Command line: run one whole job.

    python -m keyloom keyed-totals --input lines.parquet --output out/ [--quarantine bad/] [--strict]
    python -m keyloom offset-numbers --input files.parquet --output out/ --adder -3
    python -m keyloom keyed-totals --input wordkeys.txt --output out/ --format text

Run ``python -m keyloom --help`` for every job and its arguments.  Submit
the same module with ``spark-submit`` on a cluster; the session it builds
picks up the cluster's settings.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from keyloom.plans import contacts, erasure, keyed, numbers, search, text, ticks, transactions
from keyloom.streaming import jobs as streams
from keyloom.streaming.common import run_to_end


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="keyloom", description="Run a keyed-record job on Spark.")
    sub = p.add_subparsers(dest="job", required=True)

    def job(name, *args):
        sp = sub.add_parser(name)
        for a in args:
            sp.add_argument(f"--{a}", required=a in ("input", "output", "emails", "phones",
                                                      "good", "bad", "even", "odd", "table"))
        return sp

    for name in ("keyed-totals", "keyed-means"):
        job(name, "input", "output", "quarantine", "format").add_argument("--strict", action="store_true")
    job("land-keyed-pairs", "input", "table", "quarantine")
    for name in ("contact-book", "merge-contact-pairs"):
        job(name, "emails", "phones", "output", "quarantine", "format")
    job("land-contact-pairs", "emails", "phones", "table", "quarantine")
    job("contact-groups", "emails", "phones", "table", "quarantine", "format")
    for name in ("even-plus-ten", "number-total"):
        sp = job(name, "input", "output", "quarantine", "format")
        sp.add_argument("--strict", action="store_true")
    sp = job("offset-numbers", "input", "output", "quarantine", "format")
    sp.add_argument("--adder", type=int, default=10)
    sp.add_argument("--strict", action="store_true")
    job("split-numbers-by-parity", "input", "even", "odd", "quarantine", "format")
    job("land-number-records", "input", "table", "quarantine", "format")
    job("compact-number-files", "input", "output", "quarantine")
    job("word-index", "input", "table")
    job("land-text-lines", "input", "table", "format")
    sp = job("window-batch-sizes", "output")
    for name, default in (("start", 1), ("end", 10000), ("batch-size", 100)):
        sp.add_argument(f"--{name}", type=int, default=default)
    job("state-history-pages", "input", "table", "lines", "quarantine")
    for name in ("daily-sales-report", "unique-transactions"):
        job(name, "input", "table", "quarantine")
    job("clean-transactions", "input", "table", "quarantine", "report")
    job("source-hourly-values", "input", "table")
    job("search-files", "input", "table").add_argument("--search", action="append", required=True, help="words to look for; repeat for more searches")
    sp = job("erase-contacts", "emails", "phones")
    sp.add_argument("--store", required=True, help="folder with the versions of both tables")
    sp.add_argument("--name", action="append", required=True, help="name to erase; repeat for more names")
    job("route-lines-by-keyword", "input", "good", "bad", "format")
    job("longest-lines", "input", "output", "format")
    job("transaction-digest-replay", "input", "output", "quarantine")
    sp = job("transaction-digest", "input", "output", "checkpoint")
    sp.add_argument("--continuous", action="store_true", help="keep running on new files")
    sp.add_argument("--close", action="store_true",
                    help="input is complete: also write the panes still open at the end")
    return p


def main(argv: list[str] | None = None) -> None:
    a = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"keyloom-{a.job}").getOrCreate()
    fmt = getattr(a, "format", None) or "table"
    j = a.job
    if j == "keyed-totals":
        keyed.run_keyed_totals(spark, a.input, a.output, a.quarantine, a.strict, fmt)
    elif j == "keyed-means":
        keyed.run_keyed_means(spark, a.input, a.output, a.quarantine, a.strict, fmt)
    elif j == "land-keyed-pairs":
        keyed.run_land_keyed_pairs(spark, a.input, a.table, a.quarantine)
    elif j == "contact-book":
        contacts.run_contact_book(spark, a.emails, a.phones, a.output, a.quarantine, fmt)
    elif j == "merge-contact-pairs":
        contacts.run_merge_contact_pairs(spark, a.emails, a.phones, a.output, a.quarantine, fmt)
    elif j == "land-contact-pairs":
        contacts.run_land_contact_pairs(spark, a.emails, a.phones, a.table, a.quarantine)
    elif j == "contact-groups":
        contacts.run_contact_groups(spark, a.emails, a.phones, a.table, a.quarantine, fmt)
    elif j == "even-plus-ten":
        numbers.run_even_plus_ten(spark, a.input, a.output, a.quarantine, a.strict, fmt)
    elif j == "number-total":
        numbers.run_number_total(spark, a.input, a.output, a.quarantine, a.strict, fmt)
    elif j == "offset-numbers":
        numbers.run_offset_numbers(spark, a.input, a.output, a.adder, a.quarantine, a.strict,
                                   input_format=fmt)
    elif j == "split-numbers-by-parity":
        numbers.run_split_numbers_by_parity(spark, a.input, a.even, a.odd, a.quarantine,
                                            input_format=fmt)
    elif j == "land-number-records":
        numbers.run_land_number_records(spark, a.input, a.table, a.quarantine, fmt)
    elif j == "compact-number-files":
        numbers.run_compact_number_files(spark, a.input, a.output, a.quarantine)
    elif j == "word-index":
        text.run_word_index(spark, a.input, a.table)
    elif j == "land-text-lines":
        text.run_land_text_lines(spark, a.input, a.table, fmt)
    elif j == "window-batch-sizes":
        ticks.run_window_batch_sizes(spark, a.output, start=a.start, end=a.end, batch_size=a.batch_size)
    elif j == "state-history-pages":
        transactions.run_state_history_pages(spark, a.input, a.table, a.lines, a.quarantine)
    elif j == "daily-sales-report":
        transactions.run_daily_sales_report(spark, a.input, a.table, a.quarantine)
    elif j == "unique-transactions":
        transactions.run_unique_transactions(spark, a.input, a.table, a.quarantine)
    elif j == "clean-transactions":
        transactions.run_clean_transactions(spark, a.input, a.table, a.quarantine, a.report)
    elif j == "source-hourly-values":
        ticks.run_source_hourly_values(spark, a.input, a.table)
    elif j == "search-files":
        search.run_search_files(spark, a.input, a.table, a.search)
    elif j == "erase-contacts":
        erasure.run_erase_contacts(spark, a.emails, a.phones, a.store, a.name)
    elif j == "route-lines-by-keyword":
        text.run_route_lines_by_keyword(spark, a.input, a.good, a.bad, input_format=fmt)
    elif j == "longest-lines":
        text.run_longest_lines(spark, a.input, a.output, fmt)
    elif j == "transaction-digest-replay":
        transactions.run_transaction_digest_replay(spark, a.input, a.output, a.quarantine)
    elif j == "transaction-digest":
        checkpoint = a.checkpoint or f"{a.output.rstrip('/')}/_checkpoint"
        run_to_end(streams.run_transaction_digest(spark, a.input, a.output, checkpoint,
                                                  available_now=not a.continuous))
        if a.close and not a.continuous:
            streams.close_digest(spark, a.output, checkpoint)


if __name__ == "__main__":
    main()
