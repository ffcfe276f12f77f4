"""Runnable jobs: each takes a session and a folder of tables and returns its result.

A folder of tables holds `<name>.parquet` for competitions, fixtures,
provider_events, feed_messages and event_history.
"""
