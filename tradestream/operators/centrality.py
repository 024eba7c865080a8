"""Centrality of members that share groups, computed without listing the pairs in a group.

The input is distinct ``(member, group)`` rows. Two members are linked with a weight equal to the
number of groups they share. What a member receives from one group is the group's total less its
own part, so a step of PageRank is linear in the memberships even if one group holds everyone.
Groups with the same members are merged first, so a step costs no more than the distinct sets.
"""

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tradestream.storage import materialize, release


def shared_group_centrality(
    memberships: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Each linked ``member`` with its ``neighbours``, ``total_weight`` and ``centrality``.

    The centrality is weighted PageRank and sums to 1. ``tolerance`` bounds each relative error.
    """
    shared, _ = materialize(_deduplicate_groups(memberships), "groups")
    weight = F.sum(F.col("copies") * F.col("others")).alias("total_weight")
    members, count = materialize(
        shared.groupBy("member")
        .agg(weight)
        .withColumn("index", F.monotonically_increasing_id()),
        "members",
    )
    links, _ = materialize(
        shared.join(members, "member").select(
            "group", "copies", "index", "total_weight"
        ),
        "links",
    )
    release(shared)
    ranks = _page_rank(
        members.select("index"), max(count, 1), links, damping, tolerance
    )
    return (
        members.join(_count_neighbours(links), "index")
        .join(ranks, "index")
        .select("member", "neighbours", "total_weight", "centrality")
    )


def _deduplicate_groups(memberships: DataFrame) -> DataFrame:
    """The memberships of one group for each set of several members, with its ``copies``.

    Sets are told apart by their size and a 128-bit digest, so none has to be listed.
    """
    digest = [
        F.bit_xor(F.xxhash64(F.lit(half), "member")).alias(half)
        for half in ("high", "low")
    ]
    groups = (
        memberships.groupBy("group")
        .agg((F.count("*") - 1).alias("others"), *digest)
        .filter("others > 0")
        .groupBy("others", "high", "low")
        .agg(F.min("group").alias("group"), F.count("*").alias("copies"))
    )
    return memberships.join(groups, "group").select(
        "member", "group", "others", "copies"
    )


def _page_rank(
    indexes: DataFrame, count: int, links: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Solve ``centrality - damping * received = (1 - damping) / count`` by conjugate gradients.

    The graph is undirected, so the system is symmetric once products are divided by the members'
    weights. That takes a fraction of the steps of power iteration, at one job for each.
    """
    residual, direction, image = map(F.col, ("residual", "direction", "image"))

    def product(a: Column, b: Column, name: str) -> Column:
        return F.sum(a * b / F.col("total_weight")).alias(name)

    teleport = (1 - damping) / count
    state = indexes.withColumns(
        {
            "centrality": F.lit(0.0),
            "residual": F.lit(teleport),
            "direction": F.lit(teleport),
        }
    )
    previous = state
    while True:
        totals = Observation()
        measured = _with_matvec_product(state, links, damping).observe(
            totals,
            F.zeroifnull(F.max(F.abs(residual))).alias("worst"),
            product(residual, residual, "squared"),
            product(direction, image, "curvature"),
            product(image, image, "stretch"),
        )
        state, _ = materialize(measured, "ranks")
        release(previous)
        previous = state
        sums = totals.get
        # The centralities arise from the teleport just as their errors do from the residuals.
        if sums["worst"] <= tolerance * teleport:
            return state.select("index", "centrality")
        step = sums["squared"] / sums["curvature"]
        momentum = step * sums["stretch"] / sums["curvature"] - 1
        state = state.select(
            "index",
            (F.col("centrality") + step * direction).alias("centrality"),
            (residual - step * image).alias("residual"),
            (residual - step * image + momentum * direction).alias("direction"),
        )


def _with_matvec_product(
    state: DataFrame, links: DataFrame, damping: float
) -> DataFrame:
    """Add each member's ``direction`` less the damped part of it that its neighbours pass on."""
    part = F.col("direction") / F.col("total_weight")
    same_group = Window.partitionBy("group")
    return (
        links.join(state, "index")
        .withColumn("received", F.col("copies") * (F.sum(part).over(same_group) - part))
        .groupBy(*state.columns, "total_weight")
        .agg((F.col("direction") - damping * F.sum("received")).alias("image"))
    )


def _count_neighbours(links: DataFrame) -> DataFrame:
    """Count each member's distinct neighbours by uniting its groups as bit sets, 64 to a word."""
    words = links.groupBy("group", F.shiftright("index", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(index % 64))")).alias("bits")
    )
    return (
        links.join(words, "group")
        .groupBy("index", "word")
        .agg(F.bit_count(F.bit_or("bits")).alias("reached"))
        .groupBy("index")
        .agg((F.sum("reached") - 1).alias("neighbours"))
    )
