"""Event throttling that enforces a minimum gap between retained events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradestream.operators.running import LATEST, as_of_join
from tradestream.storage import materialize, release


def throttle_events(
    events: DataFrame, keys: Sequence[str], time_column: str, min_gap: int
) -> DataFrame:
    """Keep each key's first event, then each next event at least ``min_gap`` after the last kept.

    ``events`` must be unique and non-null on ``keys`` and the integer ``time_column``; the result
    has only those columns. Each selection depends on the previous one, so every event is linked
    to its next eligible event and the links are traversed by pointer doubling: each iteration
    doubles both the stride and the number of retained events.
    """
    events, _ = materialize(events.select(*keys, time_column), "instants")
    # Negating the time turns a forward lookup (first at or after) into a regular as-of join.
    history = events.select(
        *keys,
        (-F.col(time_column)).alias("_reversed"),
        F.col(time_column).alias("_next")
    )
    probes = events.withColumn("_reversed", -(F.col(time_column) + min_gap))
    links = as_of_join(
        probes,
        history,
        keys,
        "_reversed",
        {"_next": LATEST},
        block=max(min_gap // 64, 1),
    )
    links = links.filter(F.col("_next").isNotNull()).select(*keys, time_column, "_next")

    retained, _ = materialize(
        events.groupBy(*keys).agg(F.min(time_column).alias(time_column)), "kept"
    )
    links, _ = materialize(links, "links")
    release(events)
    while True:
        successors = retained.join(links, [*keys, time_column]).select(
            *keys, F.col("_next").alias(time_column)
        )
        successors, successor_count = materialize(successors, "kept")
        if not successor_count:
            release(links, successors)
            return retained
        retained = retained.unionByName(successors)
        first_hops = links.withColumnRenamed("_next", "_via")
        two_hop_links = first_hops.join(
            links.withColumnRenamed(time_column, "_via"), [*keys, "_via"]
        )
        two_hop_links, _ = materialize(two_hop_links.drop("_via"), "links")
        release(links)
        links = two_hop_links
