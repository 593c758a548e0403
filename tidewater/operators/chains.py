"""Following pointer chains (bill-to accounts, backorders) with pointer doubling.

Each round joins every unfinished node with the state of the node it currently
points to, doubling the distance it has covered, so a chain of length k needs
about log2(k) rounds.  A node still unfinished after the path could have visited
every node lies on or leads into a cycle.  Each round's state is checkpointed so
the plan does not grow with the number of rounds.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_chains(nodes: DataFrame, id_col: str, next_col: str, self_ends: bool = True) -> DataFrame:
    """Follows ``next_col`` from every node to the end of its chain.

    ``nodes``: one row per existing node; ``next_col`` is NULL where a chain ends.  A node that
    names itself ends a chain too, or is a cycle if ``self_ends`` is false.  Returns ``id, end_id, steps, complete, cyclic``: ``end_id``
    is the last existing node reached, ``steps`` the links followed to reach it and
    ``complete`` false when a link pointed at a missing node.
    """
    spark = nodes.sparkSession
    base = nodes.select(F.col(id_col).alias("id"), F.col(next_col).alias("nxt"))
    exists = base.select(F.col("id").alias("_eid"))
    b = base.join(exists, base["nxt"] == exists["_eid"], "left")
    terminal = F.col("nxt").isNull() | (F.lit(self_ends) & (F.col("nxt") == F.col("id")))
    missing = ~terminal & F.col("_eid").isNull()
    state = b.select(
        "id",
        F.when(terminal | missing, F.col("id")).otherwise(F.col("nxt")).alias("jump"),
        F.when(terminal | missing, 0).otherwise(1).alias("dist"),
        (terminal | missing).alias("done"),
        (~missing).alias("complete"),
    ).checkpoint(eager=True)
    total = state.count()
    rounds = max(1, math.ceil(math.log2(max(total, 2)))) + 1
    for _ in range(rounds):
        if state.filter(~F.col("done")).limit(1).count() == 0:
            break
        target = state.select(
            F.col("id").alias("_tid"), F.col("jump").alias("_tj"), F.col("dist").alias("_td"),
            F.col("done").alias("_tdone"), F.col("complete").alias("_tc"),
        )
        j = state.join(target, state["jump"] == target["_tid"], "left")
        moving = ~F.col("done")
        state = j.select(
            "id",
            F.when(moving, F.col("_tj")).otherwise(F.col("jump")).alias("jump"),
            F.when(moving, F.col("dist") + F.col("_td")).otherwise(F.col("dist")).alias("dist"),
            F.when(moving, F.col("_tdone")).otherwise(F.col("done")).alias("done"),
            F.when(moving, F.col("_tc")).otherwise(F.col("complete")).alias("complete"),
        ).checkpoint(eager=True)
    cyclic = ~F.col("done")
    return state.select(
        "id",
        F.when(cyclic, F.lit(None)).otherwise(F.col("jump")).alias("end_id"),
        F.when(cyclic, F.lit(None)).otherwise(F.col("dist")).cast("int").alias("steps"),
        F.when(cyclic, F.lit(False)).otherwise(F.col("complete")).alias("complete"),
        cyclic.alias("cyclic"),
    )
