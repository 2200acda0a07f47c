"""Restartable Structured Streaming jobs."""

from keyloom.streaming.jobs import (
    land_transaction_messages, stream_contact_book, stream_keyed_means, stream_keyed_totals, stream_latest_ticks,
    stream_longest_lines, stream_number_total, stream_route_lines, stream_state_totals, stream_tick_batches,
    stream_tick_panes, stream_tick_window_counts, transaction_digest,
)

__all__ = [
    "land_transaction_messages", "stream_contact_book", "stream_keyed_means", "stream_keyed_totals",
    "stream_latest_ticks", "stream_longest_lines", "stream_tick_batches",
    "stream_number_total", "stream_route_lines", "stream_state_totals", "stream_tick_panes",
    "stream_tick_window_counts", "transaction_digest",
]
