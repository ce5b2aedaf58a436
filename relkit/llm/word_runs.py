"""Periodic stretches of words ("runs") in documents, and texts without their repetitions.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q`` apart are
identical) that no neighbouring word extends. By the runs theorem, every run contains a *Lyndon
root*: a word sequence as long as the period that is the longest Lyndon word at its place, under
some order of the words or under the reverse order. So the Lyndon arrays of both orders name all runs:

1. Most texts have no place for a run. In a run, each group of neighbouring words also stands one
   period earlier, so only stretches of word groups with a near predecessor are searched.
2. The grouping phase of Baier's suffix sorter puts places with the same longest Lyndon word
   into one group. The length of a group's word is the Lyndon array; no suffix is ever sorted.
3. Each root that repeats is extended to both sides as far as words a period apart agree.

Every text is handled whole within its task; nothing is shuffled.

Defined cases: null, empty and blank texts have no words and no runs, and their collapsed text is
empty. Rows with null or repeated ids get their own result. Other columns of the input are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relkit.llm.repeated_text import Hashes
from relkit.llm.textwords import mix, slices, split_words

#: Words that are compared at once when a root is extended; doubles as they agree.
STEP = 64
FAR = np.iinfo(np.int64).max
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def lyndon_lengths(symbols: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word that starts at each place (``symbols`` are 0 to k - 1).

    Places start grouped by their first symbol. From the highest group down, each place of a
    group is passed on to the nearest place before it that is in a lower group, whose word grows by the
    group's word as often as the group points to it. Grown places form new groups directly
    above their old one. Every place is visited once.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    members = [x.tolist() for x in np.split(order, np.flatnonzero(np.diff(symbols[order])) + 1)]
    group, size = symbols.tolist(), [1] * len(members)
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    left, right = list(range(-1, n)), [*range(1, n + 1), 0]
    out = np.ones(n, np.int64)
    current = len(members) - 1
    while current >= 0:
        places = [s for s in members[current] if group[s] == current]
        members[current], length, pointed = None, size[current], {}
        for s in places:
            before, after = left[s], right[s]
            right[before], left[after] = after, before
            pointed[before] = pointed.get(before, 0) + 1
        pointed.pop(-1, None)
        if length > 1:
            out[places] = length
        grown: dict[tuple[int, int], list[int]] = {}
        for s, times in pointed.items():
            grown.setdefault((times, group[s]), []).append(s)
        for times, old in sorted(grown, reverse=True):
            new, upper = len(members), above[old]
            members.append(grown[times, old])
            size.append(size[old] + times * length)
            below.append(old)
            above.append(upper)
            above[old] = below[upper] = new
            for s in members[new]:
                group[s] = new
        current = below[current]
    return out


def agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading entries of ``a`` and ``b`` agree."""
    n, at, step = min(len(a), len(b)), 0, STEP
    while at < n:
        differ = a[at : min(at + step, n)] != b[at : min(at + step, n)]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, 2 * step
    return n


def runs_of(words: np.ndarray, periods: int = 4, least: int = 6) -> list[tuple[int, int, int]]:
    """The runs ``(start, length, period)`` of one word sequence, given as hashes, in order."""
    ids = np.unique(words, return_inverse=True)[1]
    hashes, n = Hashes(ids), len(ids)
    roots = []
    for lengths in (lyndon_lengths(ids), lyndon_lengths(ids.max() - ids)):
        # the first root in a run leaves room for all periods but one
        at = np.flatnonzero(np.arange(n) + (periods - 1) * lengths <= n)
        p = lengths[at]
        inner = (periods - 2) * p
        repeats = hashes.of(at, at + inner) == hashes.of(at + p, at + p + inner)
        roots.append(np.stack([p[repeats], at[repeats]], axis=1))
    found, last, end = [], 0, 0
    for p, at in np.unique(np.concatenate(roots), axis=0).tolist():
        if p == last and end - at >= p:
            continue  # another root of the run found last
        start = at - agreement(ids[:at][::-1], ids[: at + p][::-1])
        last, end = p, at + p + agreement(ids[at:], ids[at + p :])
        if end - start >= max(least, periods * p):
            found.append((start, end - start, p))
    return sorted(found)


def possible_stretches(hashes: np.ndarray, first: np.ndarray, periods: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of the word stretches of a slice that hold all of its runs.

    ``first`` has each text's first word, and one more entry. For periods up to ``reach`` and
    over half of it, a run shows as consecutive word groups that also stand at most ``reach`` words earlier.
    """
    size, n = min(periods, least) - 1, len(hashes)
    none = np.empty(0, np.int64)
    if n <= size:
        return none, none
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    groups = mix(text[: n - size + 1].astype(np.uint64))
    for i in range(size):
        groups = mix(groups + hashes[i : n - size + 1 + i])
    order = np.argsort(groups, kind="stable")
    same = np.flatnonzero(groups[order[1:]] == groups[order[:-1]])
    back = np.full(n + 1, FAR)
    back[order[same + 1]] = order[same + 1] - order[same]
    back[: n - size + 1][text[: n - size + 1] != text[size - 1 :]] = FAR
    edges = np.zeros(n + 1, np.int64)
    reach = 1
    while periods * (reach // 2 + 1) <= np.diff(first).max():
        change = np.diff((back <= reach).astype(np.int8), prepend=0)
        begin, end = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
        shortest = max(least - reach, (periods - 1) * (reach // 2 + 1)) - size + 1
        use = end - begin >= shortest
        begin, end = begin[use], end[use]
        np.add.at(edges, np.maximum(begin - reach, first[text[begin]]), 1)
        np.add.at(edges, end - 1 + size, -1)
        reach *= 2
    inside = np.cumsum(edges)[:n] > 0
    new = np.diff(text, prepend=-1) != 0  # stretches of neighbouring texts stay apart
    begins = np.flatnonzero(inside & (new | ~np.append(False, inside[:-1])))
    ends = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True)) + 1
    return begins, ends


def _runs(periods: int, least: int):
    def run(batches):
        for batch in batches:
            for part in slices(batch):
                words = split_words(part["text"], lower=False)
                found: list[list] = [[] for _ in range(part.num_rows)]
                begins, ends = possible_stretches(words.hashes, words.first, periods, least)
                texts = np.searchsorted(words.first, begins, side="right") - 1
                for text, a, b in zip(texts.tolist(), begins.tolist(), ends.tolist(), strict=True):
                    offset = a - int(words.first[text])
                    found[text] += [(s + offset, length, p) for s, length, p in runs_of(words.hashes[a:b], periods, least)]
                raw, collapsed = words.data.tobytes(), []
                for runs, a, b in zip(found, words.offsets[:-1].tolist(), words.offsets[1:].tolist(), strict=True):
                    kept = raw[a:b].split()
                    if runs:
                        keep = np.ones(len(kept), bool)
                        for start, length, p in runs:
                            keep[start + p : start + length] = False
                        kept = [kept[i] for i in np.flatnonzero(keep).tolist()]
                    collapsed.append(b" ".join(kept).decode())
                rows = [[{"start": s, "length": n, "period": p} for s, n, p in runs] for runs in found]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(words.counts, pa.int64()), pa.array(rows, RUNS), pa.array(collapsed, pa.string())],
                    names=["doc_id", "n_words", "runs", "collapsed"],
                )

    return run


def find_runs(docs: DataFrame, periods: int = 4, least: int = 6) -> DataFrame:
    """Find each text's runs of at least ``periods`` periods and ``least`` words.

    ``docs`` has ``doc_id`` (a number) and ``text``. Returns per row ``doc_id``, ``n_words``,
    ``runs`` (``start`` from 0, ``length`` and ``period``, all in words; ordered by start, then period) and
    ``collapsed``: the text's words, joined by single spaces, without those that only repeat a
    run's first period.
    """
    if periods < 3 or least < 2:
        raise ValueError("a run needs at least 3 periods and 2 words")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(
        _runs(periods, least),
        "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string",
    )
