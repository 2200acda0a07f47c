"""Scans, readers and sinks."""

from keyloom.sources.tables import (
    read_table, contact_lines, keyed_lines, number_files, seq_ticks, text_files, txn_messages,
)
from keyloom.sources.text import generate_sequence, read_lines, read_records
from keyloom.sources.sinks import write_lines, write_routed, write_table

__all__ = [
    "read_table", "contact_lines", "keyed_lines", "number_files", "seq_ticks", "text_files",
    "txn_messages", "generate_sequence", "read_lines", "read_records", "write_lines",
    "write_routed", "write_table",
]
