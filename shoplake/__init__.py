"""shoplake: an online shop's data warehouse as Spark DataFrame jobs.

Landed extract batches become a typed layer, a full version history, slowly
changing dimensions, a point-in-time purchase fact and daily and monthly sales
series. Shop rules (carts, checkouts, reviews, addresses) are replayed in bulk
over request logs, data quality is checked, and next week's sales are
forecast with MLlib. Every function maps DataFrames to DataFrames; I/O stays in
``sources`` and ``plans``.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
