"""Runs of repeated words: stretches of a text in which the same few words go round and round.

A run is a longest stretch of words with a smallest period q, in which words q apart are equal.
Reported are runs of at least ``MIN_WORDS`` words and ``MIN_ROUNDS`` periods; of such a run only
the first period need be kept.

Runs are found by longest common extensions. Suffix trees of the words and of their reversal are
built by Ukkonen's method. An Euler tour of a tree and a table of range minima over it tell in
constant time how many equal words follow two places, or come before them. Every run holds a
Lyndon word of its period (a word less than all its own suffixes, under one order of the words or
under the opposite one) that is the longest to start where it does. So the longest Lyndon words
at every place are extended in both directions, and no run is missed.

Trees are only built where runs can be. Any eight words in a row that lie in a run occur in it
twice, and most texts hold few such places.

Defined results: words are separated by ASCII white space. A text without runs, also a NULL or
empty one, has an empty array of runs. Rows are kept one for one, with repeated rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..workers import on_batches

MIN_WORDS = 24
MIN_ROUNDS = 3
# Any so many words in a row within a run occur in it twice: a run has at least 24 words, and
# leaving out two periods leaves at least a third of it.
WINDOW = MIN_WORDS // MIN_ROUNDS
ODD = 0x9E3779B97F4A7C15
RUN = "start bigint, length bigint, period bigint"


def split_words(text: str | None) -> list[bytes]:
    """The words between spaces, tabs and line ends, as UTF-8."""
    return (text or "").encode("utf-8", "replace").split()


def recurring_stretches(words: list[bytes]) -> list[tuple[int, int]]:
    """Stretches (first word, end) outside of which there is no run: each ``WINDOW`` words in them
    occur there twice."""
    if len(words) < MIN_WORDS:
        return []
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(len(words) - WINDOW + 1, np.uint64)
    for k in range(WINDOW):
        windows = windows * np.uint64(ODD) + hashes[k:k + len(windows)]
    at, stretch = np.arange(len(windows)), np.zeros(len(windows), np.int64)
    while len(at):
        order = np.lexsort((windows[at], stretch))
        key, part = windows[at][order], stretch[order]
        same = np.concatenate([[False], (key[1:] == key[:-1]) & (part[1:] == part[:-1]), [False]])
        again = np.zeros(len(at), bool)
        again[order] = same[1:] | same[:-1]
        kept = at[again]
        # Neighbouring windows form a stretch, if they are enough for a run.
        cuts = np.flatnonzero(np.diff(kept) != 1) + 1
        sizes = np.diff(np.concatenate([[0], cuts, [len(kept)]]))
        long = sizes > MIN_WORDS - WINDOW
        if again.all() and long.all():
            ends = np.cumsum(sizes)
            return [(int(kept[e - n]), int(kept[e - 1]) + WINDOW) for n, e in zip(sizes, ends, strict=True)]
        at, stretch = kept[np.repeat(long, sizes)], np.repeat(np.flatnonzero(long), sizes[long])
    return []


class RangeMinimum:
    """Minima between any two places of a row of numbers, in constant time. Full tables are kept
    for short ranges, and for the minima of blocks."""

    LEVELS = 5
    BLOCK = 2**LEVELS

    def __init__(self, values: np.ndarray):
        self.near = self.doubled(values, self.LEVELS)
        self.far = self.doubled(self.near[-1][::self.BLOCK], len(values).bit_length())

    @staticmethod
    def doubled(values: np.ndarray, levels: int) -> list[np.ndarray]:
        """Minima of 1, 2, 4, ... numbers from each place on."""
        table = [values]
        for k in range(levels):
            if len(table[-1]) <= 2**k:
                break
            table.append(np.minimum(table[-1][:-2**k], table[-1][2**k:]))
        return table

    @staticmethod
    def covered(table: list[np.ndarray], first: np.ndarray, last: np.ndarray) -> np.ndarray:
        level = np.frexp(last - first + 1)[1] - 1
        found = np.empty(len(first), np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(table[k][first[at]], table[k][last[at] + 1 - 2**k])
        return found

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The least number from ``first`` to ``last``, both included."""
        found = np.empty(len(first), np.int64)
        short = last - first + 1 < 2 * self.BLOCK
        found[short] = self.covered(self.near, first[short], last[short])
        first, last = first[~short], last[~short]
        edges = np.minimum(self.near[-1][first], self.near[-1][last + 1 - self.BLOCK])
        blocks = self.covered(self.far, -(-first // self.BLOCK), (last + 1) // self.BLOCK - 1)
        found[~short] = np.minimum(edges, blocks)
        return found


class SuffixTree:
    """Ukkonen's suffix tree of numbers above 0, closed by a 0 of its own."""

    def __init__(self, numbers: list[int]):
        self.text = text = [*numbers, 0]
        self.begin, self.end, self.children = [0], [0], [{}]
        begin, end, children = self.begin, self.end, self.children
        link, far = [0], len(text)
        node = edge = depth = waiting = 0

        def added(first: int, last: int) -> int:
            begin.append(first)
            end.append(last)
            children.append({})
            link.append(0)
            return len(begin) - 1

        for i, symbol in enumerate(text):
            waiting, unlinked = waiting + 1, 0
            while waiting:
                if not depth:
                    edge = i
                child = children[node].get(text[edge])
                if child is None:
                    children[node][text[edge]] = added(i, far)
                    link[unlinked], unlinked = node, 0
                else:
                    span = min(end[child], i + 1) - begin[child]
                    if depth >= span:
                        node, edge, depth = child, edge + span, depth - span
                        continue
                    if text[begin[child] + depth] == symbol:
                        link[unlinked] = node
                        depth += 1
                        break
                    middle = added(begin[child], begin[child] + depth)
                    children[node][text[edge]] = middle
                    children[middle][symbol] = added(i, far)
                    begin[child] += depth
                    children[middle][text[begin[child]]] = child
                    link[unlinked], unlinked = middle, middle
                waiting -= 1
                if node:
                    node = link[node]
                elif depth:
                    depth, edge = depth - 1, i - waiting + 1
            link[0] = 0

    def suffixes(self, backwards: bool = False) -> tuple[list[int], list[int], list[int]]:
        """An Euler tour: the length of the text above each visited node, the suffixes in
        order, and where the tour meets each of them. Their end comes before every number;
        ``backwards`` turns the order of the numbers round."""
        begin, end, children, n = self.begin, self.end, self.children, len(self.text)
        tour, order, met = [], [], [0] * n
        stack = [(0, 0, True)]
        while stack:
            node, depth, first = stack.pop()
            if first and not children[node]:
                met[n - depth] = len(tour)
                order.append(n - depth)
            elif first:
                # The node is visited again between its children.
                symbols = sorted(children[node], reverse=not backwards)
                if backwards and symbols[0] == 0:
                    symbols = [*symbols[1:], 0]
                for k, symbol in enumerate(symbols):
                    if k:
                        stack.append((node, depth, False))
                    child = children[node][symbol]
                    stack.append((child, depth + end[child] - begin[child], True))
            tour.append(depth)
        return tour, order, met


class Extensions:
    """How many numbers two places have in common from there on."""

    def __init__(self, tour: list[int], met: list[int]):
        self.minimum, self.met = RangeMinimum(np.array(tour, np.int32)), np.array(met)

    def between(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        a, b = self.met[i], self.met[j]
        return self.minimum.between(np.minimum(a, b), np.maximum(a, b))


def longest_lyndon_ends(order: list[int]) -> np.ndarray:
    """Where the longest Lyndon word from each place on ends: at the next lesser suffix."""
    rank = [0] * len(order)
    for r, i in enumerate(order):
        rank[i] = r
    ends, stack = [0] * len(order), []
    for i, r in enumerate(rank):
        while stack and rank[stack[-1]] > r:
            ends[stack.pop()] = i
        stack.append(i)
    return np.array(ends[:-1])


def runs_in(numbers: list[int]) -> np.ndarray:
    """Start, length and period of each run, a row each."""
    n, tree = len(numbers), SuffixTree(numbers)
    tour, order, met = tree.suffixes()
    after = Extensions(tour, met)
    ends = [longest_lyndon_ends(order), longest_lyndon_ends(tree.suffixes(backwards=True)[1])]
    tour, _, met = SuffixTree(numbers[::-1]).suffixes()
    before = Extensions(tour, met)
    i, j = np.tile(np.arange(n), 2), np.concatenate(ends)
    start, end, period = i - before.between(n - i, n - j), j + after.between(i, j), j - i
    long = end - start >= np.maximum(MIN_WORDS, MIN_ROUNDS * period)
    return np.unique(np.stack([start, end - start, period], axis=1)[long], axis=0)


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Start, length and period of each run, by start and period."""
    found = []
    for first, end in recurring_stretches(words):
        number, fresh = {}, count(1)
        own = [number.get(w) or number.setdefault(w, next(fresh)) for w in words[first:end]]
        found += [(first + s, n, q) for s, n, q in runs_in(own).tolist()]
    return sorted(found, key=lambda r: (r[0], r[2]))


def without_rounds(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words, of each run only those of its first period."""
    dropped = np.zeros(len(words), bool)
    for start, length, period in runs:
        dropped[start + period:start + length] = True
    return [words[i] for i in np.flatnonzero(~dropped)] if runs else words


def periodic(text: Column) -> Column:
    """The runs of a text, and its words without repeated rounds, joined by single spaces:
    struct<runs, collapsed>."""
    def searched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            runs, collapsed = [], []
            for text in texts:
                words = split_words(text)
                found = find_runs(words)
                runs.append([dict(zip(("start", "length", "period"), r, strict=True)) for r in found])
                collapsed.append(b" ".join(without_rounds(words, found)).decode())
            yield pd.DataFrame({"runs": runs, "collapsed": collapsed})

    return on_batches(searched, f"runs array<struct<{RUN.replace(' bigint', ':bigint')}>>, collapsed string", text)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the one with most rounds, and digests of all runs and
    of the collapsed text. Equal rounds go to the earlier start, then to the shorter period."""
    found = docs.select("doc_id", periodic(F.col("text")).alias("found")).select("doc_id", "found.*")

    def rounder(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(more, run).otherwise(best)

    best = F.aggregate("runs", F.get("runs", F.lit(0)), rounder)
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), "")
    return (found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.col("best.length") * 1000 / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
