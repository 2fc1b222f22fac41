"""Status lifecycles applied to ordered command logs.

A lifecycle is a forward chain of states (each command may only take the
next step) plus a *jump* state reachable from other states: CANCELLED for
orders, DELIVERED_TO_SERVICE for kitchen tickets.  A rejected command leaves
the state alone, so the state before a command depends on which earlier
commands were accepted; ``lag`` cannot express that.

Instead of folding each entity's commands in one collected array, the
accepted commands are located directly.  Because the chain only moves
forward, the command that takes step ``j`` is the first command asking for
``chain[j]`` after the one that took step ``j - 1``; the accepted jump is
the first jump command while a jump is still allowed.  Each is a window
aggregate over the entity's commands, all sharing one shuffle and one sort,
and none holds more than a running value per entity.  The state before any
command then follows from comparing its position with those step positions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Lifecycle:
    chain: tuple[str, ...]
    jump: str
    # Whether the jump is allowed from the last state of the chain.
    jump_from_last: bool
    # Whether the jump state may jump to itself again.
    jump_repeats: bool

    @property
    def states(self) -> tuple[str, ...]:
        return (*self.chain, self.jump)

    def edges(self) -> set[tuple[str, str]]:
        """Every accepted (from, to) pair."""
        out = {(a, b) for a, b in zip(self.chain, self.chain[1:])}
        sources = self.chain if self.jump_from_last else self.chain[:-1]
        out |= {(s, self.jump) for s in sources}
        if self.jump_repeats:
            out.add((self.jump, self.jump))
        return out


ORDER_LIFECYCLE = Lifecycle(
    chain=("PLACED", "ACCEPTED", "IN_PROGRESS", "READY", "COMPLETED"),
    jump="CANCELLED",
    jump_from_last=False,
    jump_repeats=False,
)
TICKET_LIFECYCLE = Lifecycle(
    chain=("NEW", "ACCEPTED", "IN_PROGRESS", "READY"),
    jump="DELIVERED_TO_SERVICE",
    jump_from_last=True,
    jump_repeats=True,
)


def apply_commands(
    commands: DataFrame,
    life: Lifecycle,
    *,
    key: str,
    initial: str = "initial_state",
    order: Sequence[str] = ("ts", "seq", "command_id"),
) -> DataFrame:
    """Resolve every command of entities whose ``initial`` state is known.

    ``commands`` has one row per command with the entity ``key``, the requested
    ``status``, the ordering columns and ``initial`` (the entity's state before
    the log).  Adds ``accepted``, ``old_status`` (state before) and ``new_state``
    (state after).
    """
    by_entity = Window.partitionBy(key)
    ordered = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    chain = life.chain
    n = len(chain)
    init_index = F.coalesce(
        *[F.when(F.col(initial) == s, F.lit(i)) for i, s in enumerate(chain)],
        F.when(F.col(initial) == life.jump, F.lit(-1)),
        F.lit(-2),
    )
    df = commands.withColumn("_pos", F.row_number().over(ordered)).withColumn("_i0", init_index)
    status = F.col("status")

    # Position of the command taking each forward step (0 = already there, null = never).
    for j in range(1, n):
        prev = F.lit(0) if j == 1 else F.col(f"_t{j - 1}")
        first_after = F.min(F.when((status == chain[j]) & (F.col("_pos") > prev), F.col("_pos"))).over(by_entity)
        df = df.withColumn(
            f"_t{j}",
            F.when(F.col("_i0") >= j, F.lit(0)).when(F.col("_i0") < 0, F.lit(None)).otherwise(
                F.when(prev.isNotNull(), first_after)
            ),
        )
    df = df.withColumn("_t0", F.when(F.col("_i0") >= 0, F.lit(0)))

    # The first accepted jump.  From a jump-state start only a repeating jump is allowed.
    first_jump = F.min(F.when(status == life.jump, F.col("_pos"))).over(by_entity)
    df = df.withColumn("_j", first_jump)
    last_step = F.col(f"_t{n - 1}")
    if life.jump_from_last:
        jump_ok = F.col("_i0") != -1
    else:
        jump_ok = (F.col("_i0") >= 0) & (F.col("_i0") < n - 1) & (last_step.isNull() | (last_step > F.col("_j")))
    if life.jump_repeats:
        jump_ok = jump_ok | (F.col("_i0") == -1)
    df = df.withColumn("_jump_at", F.when(F.col("_j").isNotNull() & jump_ok, F.col("_j")))
    jump_at = F.col("_jump_at")

    def step_valid(j: int) -> Column:
        t = F.col(f"_t{j}")
        return t.isNotNull() & (jump_at.isNull() | (t < jump_at))

    pos = F.col("_pos")
    old = F.when(jump_at.isNotNull() & (jump_at < pos), F.lit(life.jump))
    for j in range(n - 1, -1, -1):
        old = old.when(step_valid(j) & (F.col(f"_t{j}") < pos), F.lit(chain[j]))
    old = old.otherwise(F.col(initial))

    takes_step = F.lit(False)
    for j in range(1, n):
        takes_step = takes_step | (step_valid(j) & (F.col(f"_t{j}") == pos) & (F.col("_i0") < j))
    if life.jump_repeats:
        takes_jump = (status == life.jump) & jump_at.isNotNull() & (pos >= jump_at)
    else:
        takes_jump = jump_at.isNotNull() & (pos == jump_at)
    accepted = F.coalesce(takes_step | takes_jump, F.lit(False))
    helper = ["_pos", "_i0", "_j", "_jump_at"] + [f"_t{j}" for j in range(n)]
    return (
        df.withColumn("old_status", old)
        .withColumn("accepted", accepted)
        .withColumn("new_state", F.when(F.col("accepted"), status).otherwise(F.col("old_status")))
        .drop(*helper)
    )


def fold_reference(initial: str, statuses: Sequence[str], life: Lifecycle) -> list[tuple[str, bool, str]]:
    """Plain sequential fold of one entity's commands, for checking ``apply_commands``."""
    edges = life.edges()
    state = initial
    out = []
    for s in statuses:
        ok = (state, s) in edges
        new = s if ok else state
        out.append((state, ok, new))
        state = new
    return out
