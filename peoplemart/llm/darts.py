"""DartMinHash: sparse signatures of weighted sets from darts thrown by hashing.

Every element owns a region as wide as its weight and as long as the range of
ranks.  Darts fall on that plane at places that only hashes decide, so two
sets see the same darts wherever their regions overlap.  Each dart names one
coordinate of the signature; the dart of lowest rank inside a set's regions
becomes the coordinate's value.  Two sets agree in a coordinate with the
probability of their weighted Jaccard similarity.

The work is about one hash per unit of weight and ``k ln k`` darts per set,
whatever the set's size: ranks are only explored as far as a set of its
weight needs to fill its ``k`` coordinates, and further for the few sets that
then still lack one.
"""

from __future__ import annotations

import numpy as np

from peoplemart.llm.shingles import mix

_STEP = np.uint64(0xD1342543DE82EF95)
_SALT = np.uint64(0xA24BAED4963EE407)


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53


def _throw(cells: np.ndarray, owner: np.ndarray, width: np.ndarray, reach: np.ndarray):
    """Darts with a rank below ``reach`` in each unit cell: (set, rank, dart's hash)."""
    found, first, at, steps = [], 0, np.zeros(len(cells)), 1
    while len(cells):
        serial = np.arange(first, first + steps, dtype=np.uint64) * _STEP
        darts = mix(cells[:, None] + serial)
        ranks = at[:, None] - np.log(_uniform(darts)).cumsum(axis=1)
        inside = (ranks < reach[owner][:, None]) & (_uniform(mix(darts ^ _SALT)) < width[:, None])
        row, col = np.nonzero(inside)
        found.append((owner[row], ranks[row, col], darts[row, col]))
        more = ranks[:, -1] < reach[owner]
        cells, owner, width, at = cells[more], owner[more], width[more], ranks[more, -1]
        first, steps = first + steps, 16
    if not found:
        return owner, at, cells
    return tuple(np.concatenate(x) for x in zip(*found))


def dart_signatures(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, sets: int,
                    coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures (sets x coordinates) and a mask of the sets that have one.

    ``elements`` are 64-bit hashes, distinct within a set, ``weights`` their
    positive weights and ``owner`` the number of the set each belongs to.
    Sets without elements have no signature.
    """
    layers = np.ceil(weights).astype(np.int64)
    cells = np.repeat(elements, layers)
    of = np.repeat(owner, layers)
    layer = np.arange(len(cells)) - np.repeat(np.cumsum(layers) - layers, layers)
    width = np.minimum(1.0, np.repeat(weights, layers) - layer)
    cells = mix(cells + layer.astype(np.uint64) * _SALT)

    total = np.bincount(owner, weights=weights, minlength=sets)
    there = total > 0
    reach = (np.log(coordinates) + 2) * coordinates / np.where(there, total, 1)
    signature = np.zeros((sets, coordinates), np.uint64)
    open_sets = there.copy()
    while open_sets.any():
        use = open_sets[of]
        dart_of, rank, dart = _throw(cells[use], of[use], width[use], reach)
        slot = dart_of * coordinates + (mix(dart + _SALT) % np.uint64(coordinates)).astype(np.int64)
        best = np.full(sets * coordinates, np.inf)
        np.minimum.at(best, slot, rank)
        first = rank == best[slot]
        signature.ravel()[slot[first]] = dart[first]
        open_sets &= np.isinf(best.reshape(sets, coordinates)).any(axis=1)
        reach = reach * 2
    return signature, there
