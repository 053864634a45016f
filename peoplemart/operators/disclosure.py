"""Hiding small groups in shared counts, so that totals do not give them away."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from peoplemart.operators.turnover import ALL_LABEL

MIN_GROUP = 5
_COUNTS = "period_start date, region string, termination_reason string, terminations long"


def _connected(count: int, edges: np.ndarray, both_ways: np.ndarray) -> np.ndarray:
    """For every two places whether steps lead from the first to the second."""
    reach = np.eye(count, dtype=bool)
    reach[edges[:, 0], edges[:, 1]] = True
    reach[edges[both_ways, 1], edges[both_ways, 0]] = True
    while True:
        further = (reach.astype(np.float32) @ reach.astype(np.float32)) > 0
        if (further == reach).all():
            return reach
        reach = further


def _bridges(count: int, edges: np.ndarray) -> np.ndarray:
    """Marks edges that lie on no cycle, ignoring directions."""
    neighbours: list[list[tuple[int, int]]] = [[] for _ in range(count)]
    for number, (a, b) in enumerate(edges.tolist()):
        neighbours[a].append((b, number))
        neighbours[b].append((a, number))
    entered, lowest, found = [-1] * count, [0] * count, np.zeros(len(edges), bool)
    time = 0
    for root in range(count):
        if entered[root] >= 0:
            continue
        entered[root] = lowest[root] = time
        time += 1
        path = [(root, -1, iter(neighbours[root]))]
        while path:
            place, by, rest = path[-1]
            for other, number in rest:
                if number == by:
                    continue
                if entered[other] >= 0:
                    lowest[place] = min(lowest[place], entered[other])
                    continue
                entered[other] = lowest[other] = time
                time += 1
                path.append((other, number, iter(neighbours[other])))
                break
            else:
                path.pop()
                if path:
                    lowest[path[-1][0]] = min(lowest[path[-1][0]], lowest[place])
                    found[by] = lowest[place] == entered[place]
    return found


def can_differ(edges: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Which hidden counts could be another whole number with all published counts as they are.

    Counts are flows: from the start over a region and a reason to the end
    and, as the grand total, back.  What enters a place leaves it, since totals are
    sums.  So hidden counts can only change together along a cycle, up along
    its direction and down against it, and a count of 0 only up.  A count above 0 is
    fixed exactly if it is a bridge among the hidden ones that steps lead back and forth between.
    """
    size = int(edges.max(initial=0)) + 1
    reach = _connected(size, edges, counts > 0)
    within = (reach & reach.T)[edges[:, 0], edges[:, 1]]
    free = within.copy()
    free[within] = ~_bridges(size, edges[within])
    return free


def hidden_counts(edges: np.ndarray, counts: np.ndarray, min_group: int) -> np.ndarray:
    """Marks the counts to hide: all small ones, and no more others than it takes to protect them.

    From everything hidden, the largest counts are published as long as every
    small one can still differ; groups that cannot be published whole are halved.
    A count that had to stay hidden once would also have to later, as more is known then.
    """
    small, hidden = counts < min_group, np.ones(len(counts), bool)
    waiting = [np.flatnonzero(~small)[np.argsort(-counts[~small], kind="stable")]]
    while waiting:
        group = waiting.pop()
        if not len(group):
            continue
        hidden[group] = False
        if can_differ(edges[hidden], counts[hidden])[small[hidden]].all():
            continue
        hidden[group] = True
        if len(group) > 1:
            waiting += [group[len(group) // 2:], group[:len(group) // 2]]
    return hidden


def _protected(min_group: int):
    def protect(month: pd.DataFrame) -> pd.DataFrame:
        region, reason = (pd.factorize(month[c], use_na_sentinel=False)[0] + 2 for c in ("region", "termination_reason"))
        reason += region.max()
        of_region, of_reason = (month[c] != ALL_LABEL for c in ("region", "termination_reason"))
        start, end = 0, 1
        source = np.where(of_region & of_reason, region, np.where(of_region, start, np.where(of_reason, reason, end)))
        target = np.where(of_region & of_reason, reason, np.where(of_region, region, np.where(of_reason, end, start)))
        counts = month["terminations"].to_numpy()
        hidden = hidden_counts(np.stack([source, target], axis=1), counts, min_group)
        return month.assign(terminations=pd.Series(counts, month.index, dtype="Int64").mask(hidden))
    return protect


def protected_leaver_counts(cube: DataFrame, min_group: int = MIN_GROUP) -> DataFrame:
    """The cube of leavers by month, region and reason, with null for hidden counts.

    Counts below ``min_group`` are hidden, totals included, and as many others as it
    takes so that no small one follows from the rest; none is altered.
    Months are protected one by one, each with a row per region and reason, not per leaver.
    """
    return (cube.select("period_start", "region", "termination_reason", "terminations")
            .groupBy("period_start").applyInPandas(_protected(min_group), _COUNTS))
