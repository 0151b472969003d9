"""Structured Streaming versions of the loads and monitors.

Orders can arrive months late and must still be counted, and one feed may lag far behind the other.
These streams therefore keep state in warehouse tables instead of expiring it with a watermark.
Each micro-batch is a regular load that is committed exactly once.
"""
