"""tracelake: a Spark-native telemetry warehouse for LLM agents.

Agents emit trace spans. ``tracelake`` validates them and lands them raw in a
Bronze table, folds them into one row per conversation in Silver, and rolls
those up into hourly and daily Gold tables of cost, tokens, error rate,
distinct users and latency percentiles per agent and customer.

Every operator is a ``DataFrame -> DataFrame`` function made of built-in Spark
expressions, so the same code serves batch jobs, backfills and streams.
"""

__version__ = "0.1.0"
