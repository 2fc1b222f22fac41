"""Spark-native analytics for restaurant ordering data.

Order validation and pricing, billing, kitchen tickets, status lifecycles,
catalog maintenance, user access audits, versioned fact tables built from
the message bus, and the sales reports over them, all as DataFrame jobs.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
