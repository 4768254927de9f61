"""Readers for the raw feeds, batch and streaming."""

from eventide.sources.tables import (
    read_access_log,
    read_feed,
    read_login_attempts,
    read_order_lines,
    read_user_behavior,
    scan_access_log,
    scan_login_attempts,
    scan_user_behavior,
)

__all__ = [
    "read_access_log",
    "read_feed",
    "read_login_attempts",
    "read_order_lines",
    "read_user_behavior",
    "scan_access_log",
    "scan_login_attempts",
    "scan_user_behavior",
]
