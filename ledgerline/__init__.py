"""Subscription revenue analytics on Apache Spark.

Loads account, subscription, feature usage, support ticket and churn event
records into typed, key-checked tables, expands subscriptions into a monthly
history and reports how monthly recurring revenue (MRR) moves, together with
usage, support, churn and data-quality reports. Every job is a composition of
DataFrame operations so that Catalyst plans it and the same code runs on a
laptop or a cluster.
"""

__all__ = ["schemas", "session"]
