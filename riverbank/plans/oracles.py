"""Reference SQL for the queries, written for DuckDB over the same tables.

Each ``<query>.sql`` file beside this module states, in plain SQL over the raw tables
(registered as views under their table names), what one query returns.  The test suite
runs them and compares the results with the Spark queries.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent

# SQL that is not a query's answer by itself: the mention rows behind the feed, and the
# exact distinct counts that the approximate windowed count must stay within 5% of.
HELPERS = {"mentioned_users", "exact_mentioned_users_sliding"}

# Queries whose rows equal another query's; they share its SQL.
SAME_ROWS_AS = {
    "link_rank_join_partitioned": "link_rank_join",
    "link_rank_join_cached": "link_rank_join",
    "mention_feed": "mentioned_users",
    "mention_feed_readback": "mentioned_users",
    "mention_feed_compaction": "mentioned_users",
}


def oracle_sql(name: str) -> str:
    """The SQL text for query ``name``."""
    return (HERE / f"{SAME_ROWS_AS.get(name, name)}.sql").read_text()


# Queries whose doubles are sums taken in an order each engine chooses: their SQL agrees
# with Spark to about 1e-12 relative, which the tests allow, but not bit for bit.
ORDER_SENSITIVE = {"link_rank_join", "link_rank_join_partitioned", "link_rank_join_cached", "link_rank_pregel"}


def all_oracles() -> dict[str, str]:
    """Every query with reference SQL, by name."""
    names = sorted(p.stem for p in HERE.glob("*.sql") if p.stem not in HELPERS)
    names += sorted(SAME_ROWS_AS)
    return {name: oracle_sql(name) for name in names}


def oracle_queries() -> dict[str, str]:
    """The queries whose reference SQL gives exactly the same values, by name."""
    return {name: sql for name, sql in all_oracles().items() if name not in ORDER_SENSITIVE}
