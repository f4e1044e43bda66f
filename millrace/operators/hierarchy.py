"""Walking a parent-pointer hierarchy (employee -> manager) with joins.

Every node's chain of ancestors is found by *pointer doubling*: each round
joins a node's partial chain with the partial chain of the last node reached,
so the known chain length doubles per round and a hierarchy of depth ``d``
needs about ``log2(d)`` rounds, each one distributed join. Rounds stop for a
node when its chain reaches a root (no parent), a parent that is not a node
(an orphan), or would repeat a node (a cycle). Chains are truncated before
the first repeat, so arrays never exceed the number of distinct ancestors.

Each round's state is checkpointed to the shared checkpoint folder, which
cuts lineage and lets a lost executor's work be recomputed from the last
round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.session import materialize, shared_folder

MAX_ROUNDS = 64


def _first_repeat_cut(chain, self_id):
    """Chain truncated before its first element equal to ``self_id`` or to an
    earlier element."""
    idx = F.sequence(F.lit(1), F.size(chain))
    repeats = F.filter(
        idx,
        lambda i: (F.try_element_at(chain, i) == self_id)
        | (F.array_position(F.slice(chain, 1, i - 1), F.try_element_at(chain, i)) > 0),
    )
    first = F.try_element_at(repeats, F.lit(1))
    return F.when(F.size(chain) == 0, chain).when(
        F.size(repeats) > 0, F.slice(chain, 1, first - 1)
    ).otherwise(chain), F.size(repeats) > 0


def root_levels(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """For each node (ids unique), the root it ends at and its level below it.

    Returns ``node, level, top, status``. A root has level 0 and itself as top;
    status is as in :func:`ancestor_chains`. Only a pointer and a distance per
    node are carried, whatever the depth. A round in which no open node ends
    proves that all open ones loop: a node further up would have ended in it.
    """
    base = nodes.select(F.col(node).alias("id"), F.col(parent).cast("bigint").alias("top"))
    known = base.select(F.col("id").alias("top"), F.lit(True).alias("_exists"))
    is_root = F.col("top").isNull()
    state = materialize(
        base.join(known, "top", "left").select(
            "id",
            F.coalesce("top", "id").alias("top"),
            F.when(is_root, 0).otherwise(1).cast("bigint").alias("level"),
            F.when(is_root, "ok").when(F.col("_exists").isNull(), "orphan").alias("status"),
        )
    )
    still_open = state.where(F.col("status").isNull()).count()
    while still_open:
        step = state.select(
            F.col("id").alias("top"), F.col("top").alias("_top"), F.col("level").alias("_level"), F.col("status").alias("_status")
        )
        advanced = (
            state.where(F.col("status").isNull())
            .join(step, "top")
            .select("id", F.col("_top").alias("top"), (F.col("level") + F.col("_level")).alias("level"), F.col("_status").alias("status"))
        )
        state = materialize(state.where(F.col("status").isNotNull()).unionByName(advanced))
        before, still_open = still_open, state.where(F.col("status").isNull()).count()
        if still_open == before:
            break
    return state.select(F.col("id").alias(node), "level", "top", F.coalesce("status", F.lit("cycle")).alias("status"))


def _rings(rows: DataFrame) -> DataFrame:
    """``id, ring, member`` of nodes that all lead into a ring: its smallest id, and whether they are part of it.

    Pointers double their reach and carry the smallest id passed. Once they reach as far as
    there are nodes, each one points into its ring, and every member is pointed at.
    """
    count = rows.count()
    state, reach = rows.select("id", F.col("up").alias("ahead"), F.col("id").alias("least")), 1
    while reach < count:
        step = state.select(F.col("id").alias("ahead"), F.col("ahead").alias("_ahead"), F.col("least").alias("_least"))
        state = materialize(
            state.join(step, "ahead").select("id", F.col("_ahead").alias("ahead"), F.least("least", "_least").alias("least"))
        )
        reach *= 2
    ring = state.select(F.col("id").alias("ahead"), F.col("least").alias("ring"))
    members = state.select(F.col("ahead").alias("id")).distinct().withColumn("member", F.lit(True))
    return state.join(ring, "ahead").join(members, "id", "left").select("id", "ring", F.coalesce("member", F.lit(False)).alias("member"))


def totals_below(nodes: DataFrame, node: str, parent: str, value: str, out: str = "total") -> DataFrame:
    """For each node, the 64-bit sum of ``value`` over all distinct nodes under it.

    Sums double their reach every round: a node adds what has gathered at the
    nodes one reach below it, so no pair of a node and its ancestor is made.
    In a loop each member is under every other, and so is all that leads into
    the loop; so a loop is summed once, and each member takes the rest.
    """
    rows = materialize(
        nodes.select(F.col(node).alias("id"), F.col(parent).cast("bigint").alias("up"), F.col(value).cast("bigint").alias("own"))
    )
    looping = root_levels(rows, "id", "up").where(F.col("status") == "cycle").select("id")
    rings = materialize(_rings(materialize(rows.join(looping, "id", "left_semi"))))
    members = rings.where("member").select("id")
    # What leads into a loop ends there, like a tree.
    ends = members.select(F.col("id").alias("up"), F.lit(True).alias("_ends"))
    up = F.when(F.col("_ends").isNull(), F.col("up")).alias("up")
    state = rows.join(members, "id", "left_anti").join(ends, "up", "left").select("id", up, F.col("own").alias("gathered"))
    while not (state := materialize(state)).where(F.col("up").isNotNull()).isEmpty():
        gained = state.where(F.col("up").isNotNull()).groupBy(F.col("up").alias("id")).agg(F.sum("gathered").alias("_gained"))
        step = state.select(F.col("id").alias("up"), F.col("up").alias("_up"))
        state = (
            state.join(gained, "id", "left")
            .join(step, "up", "left")
            .select("id", F.col("_up").alias("up"), (F.col("gathered") + F.coalesce("_gained", F.lit(0))).alias("gathered"))
        )
    below = state.join(rows, "id").select("id", (F.col("gathered") - F.col("own")).alias("below"))
    in_rings = rings.join(rows, "id")
    whole = in_rings.groupBy("ring").agg(F.sum("own").alias("_whole"))
    of_members = in_rings.where("member").join(whole, "ring").select("id", (F.col("_whole") - F.coalesce("own", F.lit(0))).alias("below"))
    return below.unionByName(of_members).select(F.col("id").alias(node), F.col("below").alias(out))


def ancestor_chains(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """For each node (ids unique), its ancestors nearest first and a status.

    Returns ``node, chain, status`` where status is ``ok`` (the chain ends at
    a root; empty for a root), ``orphan`` (it ends at a parent id that is no
    node) or ``cycle`` (it stops just before a node would repeat, the node
    itself counting as seen).
    """
    shared_folder(nodes.sparkSession)
    base = nodes.select(F.col(node).alias("id"), F.col(parent).alias("parent"))
    ids = base.select(F.col("id").alias("last"), F.lit(True).alias("_exists"))
    # Initial state: the chain holds the parent, if any.
    state = base.select(
        "id",
        F.when(F.col("parent").isNull(), F.array().cast("array<bigint>"))
        .otherwise(F.array(F.col("parent").cast("bigint")))
        .alias("chain"),
    )
    # A self-parent is a cycle of one: its chain is empty.
    state = state.withColumn(
        "status",
        F.when(F.size("chain") == 0, F.lit("ok")).when(
            F.try_element_at("chain", F.lit(1)) == F.col("id"), F.lit("cycle")
        ),
    ).withColumn("chain", F.when(F.col("status") == "cycle", F.array().cast("array<bigint>")).otherwise(F.col("chain")))
    # Orphans: the parent is no node.
    state = (
        state.withColumn("last", F.try_element_at("chain", F.lit(-1)))
        .join(ids, "last", "left")
        .withColumn(
            "status",
            F.when(F.col("status").isNull() & F.col("_exists").isNull(), F.lit("orphan")).otherwise(
                F.col("status")
            ),
        )
        .select("id", "chain", "status")
    )
    state = state.checkpoint()
    for round_no in range(MAX_ROUNDS + 1):
        open_rows = state.where(F.col("status").isNull())
        if open_rows.isEmpty():
            break
        if round_no == MAX_ROUNDS:
            # Chains double every round, so this needs a depth beyond 2**MAX_ROUNDS.
            raise RuntimeError(f"hierarchy walk did not finish in {MAX_ROUNDS} rounds")
        done = state.where(F.col("status").isNotNull())
        step = state.select(
            F.col("id").alias("last"), F.col("chain").alias("next_chain"), F.col("status").alias("next_status")
        )
        joined = open_rows.withColumn("last", F.try_element_at("chain", F.lit(-1))).join(step, "last", "left")
        combined = F.concat("chain", "next_chain")
        cut, looped = _first_repeat_cut(combined, F.col("id"))
        advanced = joined.select(
            "id",
            cut.alias("chain"),
            F.when(looped, F.lit("cycle"))
            .when(F.col("next_status").isNotNull(), F.col("next_status"))
            .alias("status"),
        )
        state = done.unionByName(advanced).checkpoint()
    return state.select(F.col("id").alias(node), "chain", "status")
