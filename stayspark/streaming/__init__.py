"""Structured Streaming queries that incrementally update warehouse tables as files arrive.

The queries use no event-time watermarks, because late data must be processed however late it
arrives. Results are independent of micro-batch boundaries and restarts.
"""
