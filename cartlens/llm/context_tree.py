"""Context-tree weighting over the bytes of texts, with the tree cut into parts that Spark works on apart.

A byte is eight binary decisions, each with its own tree of contexts: the
last 0, 1, ... ``depth`` bytes before it.  Every context keeps a
Krichevsky-Trofimov estimate of its decision, and a context's weight says how well it
predicted the training data by itself compared with the longer contexts below it.
The probability of a byte mixes the estimates of all depths by these weights.

Contexts are numbers: the byte just before is lowest, and ``depth`` is 1 to 6.  Contexts
that end in the same ``TRUNK`` bytes form a branch.  All longer contexts of a branch lie
within it, so each branch is worked out by one task.  Only the trunk, the contexts
shorter than that, sees sums over all branches; it has at most 65,280 rows however large
the corpus is.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEPTH = 5
TRUNK = 2
KEYS_PER_PART = 1 << 18
MIN_PARTS = 64


def context_keys(symbols: np.ndarray, depth: int) -> np.ndarray:
    """For every byte from position ``depth`` on: the ``depth`` bytes before it, and itself in the lowest byte."""
    wide = symbols.astype(np.int64)
    return sum(wide[depth - i:len(wide) - i] << (8 * i) for i in range(depth + 1))


def _log_gamma(z: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for ``z > 0``, by Stirling's series at ``z + 5``."""
    shifted = z + 5
    series = ((shifted - 0.5) * np.log(shifted) - shifted + 0.5 * math.log(2 * math.pi)
              + 1 / (12 * shifted) - 1 / (360 * shifted ** 3))
    return series - np.log(z * (z + 1) * (z + 2) * (z + 3) * (z + 4))


class Level:
    """The contexts of one length: how often each was followed by 0 and 1, and how its estimates weigh.

    ``log_p`` is the weighted log probability that a context gives to its training data, and ``own``
    the share of its own estimate in that.  ``deeper`` is the sum of ``log_p`` over the contexts
    one byte longer; the longest contexts have none.
    """

    def __init__(self, nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, deeper: np.ndarray | None = None):
        self.nodes, self.zeros, self.ones = nodes, zeros, ones
        self.one = (ones + 0.5) / (zeros + ones + 1)
        alone = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - math.log(math.pi)
        if deeper is None:
            self.log_p, self.own = alone, np.ones(len(nodes))
        else:
            both = np.logaddexp(alone, deeper)
            self.log_p, self.own = both - math.log(2), np.exp(alone - both)

    def sums(self, length: int) -> tuple[np.ndarray, ...]:
        """Contexts of ``length`` bytes above these, with summed ``zeros``, ``ones`` and ``log_p``."""
        above, place = np.unique(shorter(self.nodes, length), return_inverse=True)
        return above, *(np.bincount(place, x, len(above)) for x in (self.zeros, self.ones, self.log_p))

    def mix(self, p: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Go on mixing the probability of a 1: ``p`` so far, and the weight ``left`` for these contexts and longer ones."""
        return p + left * self.own * self.one, left * (1 - self.own)


def shorter(nodes: np.ndarray, length: int) -> np.ndarray:
    """The same decisions after only the last ``length`` bytes."""
    return nodes & ((1 << 8 * (length + 1)) - 1)


def _decision(keys: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """One of the eight decisions of each key's byte: its node (context and bits so far) and its bit."""
    byte = keys & 255
    return (keys >> 8 << 8) | (1 << step) | (byte >> (8 - step)), (byte >> (7 - step)) & 1


def _branch_levels(nodes: np.ndarray, bits: np.ndarray, n: np.ndarray, depth: int, trunk: int) -> list[Level]:
    """Levels of whole branches, from ``depth`` down to ``trunk`` bytes."""
    known, place = np.unique(nodes, return_inverse=True)
    ones = np.bincount(place, n * bits, len(known))
    levels = [Level(known, np.bincount(place, n, len(known)) - ones, ones)]
    for length in range(depth - 1, trunk - 1, -1):
        levels.append(Level(*levels[-1].sums(length)))
    return levels


def _trunk(sums: pd.DataFrame, trunk: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes just above the branches in order, with their mixed probability and the weight left for the branches."""
    sums = sums.sort_values("node")
    levels = [Level(*(sums[c].to_numpy() for c in ("node", "zeros", "ones", "deeper")))]
    for length in range(trunk - 2, -1, -1):
        levels.append(Level(*levels[-1].sums(length)))
    above = levels[-1].nodes
    p, left = np.zeros(len(above)), np.ones(len(above))
    for length, level in enumerate(reversed(levels)):
        place = np.searchsorted(above, shorter(level.nodes, max(length - 1, 0)))
        p, left = level.mix(p[place], left[place])
        above = level.nodes
    return above, p, left


def byte_probabilities(counted: DataFrame, depth: int = DEPTH) -> DataFrame:
    """``key, n, log10_p`` for every row of ``key, n`` (see ``context_keys``); ``counted`` is read twice.

    ``n`` is how often the training data has the byte after its context; keys
    that only other data has come with ``n`` 0 and are given their probability too.
    """
    trunk = min(TRUNK, depth)
    parts = max(MIN_PARTS, -(-counted.count() // KEYS_PER_PART))
    branch = F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * trunk) - 1))
    dealt = counted.select("key", "n", F.pmod(F.xxhash64(branch), F.lit(parts)).alias("part")).groupBy("part")

    def add_up(part: pd.DataFrame) -> pd.DataFrame:
        keys, n = part["key"].to_numpy(), part["n"].to_numpy()
        found = [_branch_levels(*_decision(keys, step), n, depth, trunk)[-1].sums(trunk - 1) for step in range(8)]
        return pd.DataFrame(dict(zip(("node", "zeros", "ones", "deeper"), map(np.concatenate, zip(*found)))))

    sums = (dealt.applyInPandas(add_up, "node long, zeros double, ones double, deeper double").groupBy("node")
            .agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "deeper")]))
    top = _trunk(sums.toArrow().to_pandas(), trunk)
    shared = counted.sparkSession.sparkContext.broadcast(top)

    def spell(part: pd.DataFrame) -> pd.DataFrame:
        keys, n = part["key"].to_numpy(), part["n"].to_numpy()
        above, p_above, left_above = shared.value
        total = np.zeros(len(keys))
        for step in range(8):
            nodes, bits = _decision(keys, step)
            levels = _branch_levels(nodes, bits, n, depth, trunk)[::-1]
            place = np.searchsorted(above, shorter(levels[0].nodes, trunk - 1))
            p, left = levels[0].mix(p_above[place], left_above[place])
            for upper, level, length in zip(levels, levels[1:], range(trunk, depth)):
                place = np.searchsorted(upper.nodes, shorter(level.nodes, length))
                p, left = level.mix(p[place], left[place])
            p = p[np.searchsorted(levels[-1].nodes, nodes)]
            total += np.log10(np.where(bits == 1, p, 1 - p))
        return pd.DataFrame({"key": keys, "n": n, "log10_p": total})

    return dealt.applyInPandas(spell, "key long, n long, log10_p double")
