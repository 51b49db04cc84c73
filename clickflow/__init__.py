"""clickflow: a Spark-native lakehouse for shop clickstream events.

Events land as JSON Lines files, are ingested into a raw (bronze) table in
batch or through Structured Streaming, cleaned and deduplicated into a
date-partitioned (silver) table, and aggregated into reporting (gold) tables:
daily KPIs, event-type metrics, product and category revenue and in-order
journey funnels.

Every operator is a function from DataFrames to a DataFrame built from
Spark's own expressions, so Catalyst plans, prunes and pushes down the whole
job; reading and writing happen only at the edges (``clickflow.sources``,
``clickflow.plans`` and ``clickflow.streaming``).
"""

__version__ = "0.1.0"
