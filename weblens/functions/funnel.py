"""Funnel expressions: first-occurrence flags and the purchase state machine.

Purchases follow a small automaton over the funnel steps s0..s(n-1)
(home, products, cart, checkout by default):

* s0 moves to state 1 from any state;
* s_k (0 < k < n-1) moves state k to state k+1;
* s(n-1) in state n-1 counts one purchase and moves to state 1;
* anything else leaves the state unchanged. The start state is 0.

Because the automaton is finite, the effect of any stretch of events is a
*transition table*: for each start state, the end state and the purchases
counted. Tables compose associatively, so a long session can be cut into
time slices, each slice reduced on its own, and the tables chained in time
order. No task ever has to see a whole session.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def step_index(path: Column, steps: Sequence[str]) -> Column:
    """0-based index of ``path`` among the steps, or null."""
    expr = None
    for i, s in enumerate(steps):
        expr = (F.when(path == F.lit(s), F.lit(i)) if expr is None
                else expr.when(path == F.lit(s), F.lit(i)))
    return expr


def _advance(entry: Column, k: Column, n: int) -> Column:
    """One automaton move of a table entry struct(s, c) on step index k."""
    s, c = entry["s"], entry["c"]
    new_s = (
        F.when(k == 0, F.lit(1))
        .when((k == n - 1) & (s == n - 1), F.lit(1))
        .when((k > 0) & (k < n - 1) & (s == k), k + 1)
        .otherwise(s)
    )
    new_c = c + F.when((k == n - 1) & (s == n - 1), F.lit(1)).otherwise(F.lit(0)).cast("long")
    return F.struct(new_s.cast("int").alias("s"), new_c.alias("c"))


def identity_table(n: int) -> Column:
    """Transition table that changes nothing."""
    return F.array(*[F.struct(F.lit(i).cast("int").alias("s"), F.lit(0).cast("long").alias("c"))
                     for i in range(n)])


def transition_table(step_indices: Column, n: int) -> Column:
    """Transition table of an ordered array of step indices (ints)."""
    return F.aggregate(
        step_indices,
        identity_table(n),
        lambda acc, k: F.transform(acc, lambda e: _advance(e, k, n)),
    )


def run_tables(tables: Column) -> Column:
    """Purchases from state 0 through an ordered array of transition tables."""
    start = F.struct(F.lit(0).cast("int").alias("s"), F.lit(0).cast("long").alias("c"))
    end = F.aggregate(
        tables,
        start,
        lambda acc, t: F.struct(
            F.element_at(t, acc["s"] + 1)["s"].alias("s"),
            (acc["c"] + F.element_at(t, acc["s"] + 1)["c"]).alias("c"),
        ),
    )
    return end["c"]


def purchases_from_paths(paths: Column, steps: Sequence[str]) -> Column:
    """Purchases of one ordered array of paths, starting in state 0."""
    n = len(steps)
    idx = F.filter(F.transform(paths, lambda p: step_index(p, steps)), lambda k: k.isNotNull())
    return run_tables(F.array(transition_table(idx, n)))


def flags_from_firsts(firsts: Sequence[Column]) -> list[Column]:
    """Cumulative funnel flags from each step's first occurrence.

    ``firsts[k]`` is an orderable value (e.g. struct(ts, path)) of step k's
    first occurrence, or null when the step never occurs. Flag k holds when
    flag k-1 holds and step k first occurs after step k-1 first occurs.
    """
    flags = [firsts[0].isNotNull()]
    for k in range(1, len(firsts)):
        flags.append(flags[-1] & firsts[k].isNotNull() & (firsts[k] > firsts[k - 1]))
    return [F.coalesce(f, F.lit(False)) for f in flags]
