"""Structured Streaming jobs over the order export."""

from ordermart.streaming.orders import (
    daily_counts,
    latest_counts,
    read_order_stream,
    run_daily_orders,
    run_order_funnel,
    start_counting,
    status_counts,
    stream_location,
)

__all__ = [
    "daily_counts",
    "latest_counts",
    "read_order_stream",
    "run_daily_orders",
    "run_order_funnel",
    "start_counting",
    "status_counts",
    "stream_location",
]
