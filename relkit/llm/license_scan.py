"""License notices in texts, found with an exact set-similarity join.

A template is a set of words. A text is covered by overlapping blocks of words, and a
block matches a template when it contains at least the template's ``share`` of its words.
Longer templates get longer blocks, so whole license texts can be searched for.

Comparing every block with every template is avoided by a global order of the template
words, rarest in the corpus first:

* prefix filter: a matching block must hold one of the template's rarest words, so only
  blocks with such a word become candidates;
* positional filter: with the rarest shared word at some place of the order, the block must
  hold enough template words from there on;
* length filter: a block with too few words cannot match.

Exact containment decides on the candidates. Templates marked as phrases must occur word
by word; each place is reported.

Words are runs of letters and digits after lower-casing A-Z. Defined cases: null and
wordless texts match nothing, and a corpus without any template word yields no matches.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relkit.llm.textwords import ALNUM, slices, split_words

#: Blocks start every ``STEP`` words and are twice as long. A template that does not fit in a step
#: gets steps of twice, four times, ... the length.
STEP = 32


class Template(NamedTuple):
    label: str
    text: str
    share: float = 0.8
    phrase: bool = False


#: Names of licenses, the opening words of their standard notices, and short licenses as a whole.
TEMPLATES = [
    Template("mit", "MIT License", 1.0, True),
    Template("apache", "Apache License", 1.0, True),
    Template("gpl", "General Public License", 1.0, True),
    Template("apache-notice", "Licensed under the Apache License, Version 2.0"),
    Template("mit-notice", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    Template("gpl-notice", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    Template("bsd-notice", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    Template("mpl-notice", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    Template("cc-notice", "This work is licensed under a Creative Commons Attribution License"),
    Template("mit-text", """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
        LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
        SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION
        OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
        DEALINGS IN THE SOFTWARE."""),
    Template("isc-text", """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE
        IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
        WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
        INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
        IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
        PERFORMANCE OF THIS SOFTWARE."""),
]

MATCHES = "array<struct<label:string,word:int,containment:double,phrase:boolean>>"
MATCH_TYPE = pa.struct([("label", pa.string()), ("word", pa.int32()), ("containment", pa.float64()), ("phrase", pa.bool_())])


class Matcher:
    """The templates as word sets over a vocabulary in the given order of words."""

    def __init__(self, templates: list[Template], frequency: np.ndarray | None = None):
        self.templates = templates
        words = split_words(pa.array([t.text for t in templates]), ALNUM)
        self.sequences = [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        self.step = [max(STEP, 1 << (len(s) - 1).bit_length()) for s in self.sequences]
        self.vocabulary = np.unique(words.hashes)
        frequency = np.zeros(len(self.vocabulary)) if frequency is None else frequency
        self.rank = np.argsort(np.argsort(frequency, kind="stable"))
        self.sequences = [self.rank[np.searchsorted(self.vocabulary, s)] for s in self.sequences]
        self.sets = np.zeros((len(templates), len(self.vocabulary)), np.int32)
        for i, s in enumerate(self.sequences):
            self.sets[i, s] = 1
        self.size = self.sets.sum(axis=1)
        self.need = np.ceil(self.size * [t.share for t in templates] - 1e-9).astype(int)
        rarest_first = np.cumsum(self.sets, axis=1)
        self.prefix = (self.sets == 1) & (rarest_first <= (self.size - self.need + 1)[:, None])

    def known(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's place in the order, or -1."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, self.rank[at], -1)

    def find(self, ranks: np.ndarray, first: np.ndarray) -> list[tuple[int, int, float]]:
        """Matches in a slice of texts: template, word (of the slice), containment."""
        return [match for step in sorted(set(self.step)) for match in self.find_in_blocks(ranks, first, step)]

    def find_in_blocks(self, ranks: np.ndarray, first: np.ndarray, step: int) -> list[tuple[int, int, float]]:
        """Matches of the templates whose blocks start every ``step`` words."""
        word = np.flatnonzero(ranks >= 0)
        if not len(word):
            return []
        chosen = [i for i, s in enumerate(self.step) if s == step]
        # blocks are numbered through the slice: each text has one per step, and one more
        blocks = np.diff(first) // step + 2
        base = np.cumsum(blocks) - blocks
        text = np.searchsorted(first, word, side="right") - 1
        block = base[text] + (word - first[text]) // step + 1
        lead = self.prefix[chosen].any(axis=0)[ranks[word]]
        wanted = np.union1d(block[lead], block[lead] - 1)
        if not len(wanted):
            return []
        held = np.zeros((len(wanted), len(self.vocabulary)), np.int32)
        for shift in (0, 1):
            at = np.minimum(np.searchsorted(wanted, block - shift), len(wanted) - 1)
            ok = wanted[at] == block - shift
            held[at[ok], ranks[word[ok]]] = 1
        from_here = np.cumsum(held[:, ::-1], axis=1)[:, ::-1]
        found = []
        for i in chosen:
            t = self.templates[i]
            shared = held[:, self.prefix[i]]
            candidate = np.flatnonzero(shared.any(axis=1))
            rarest = np.flatnonzero(self.prefix[i])[shared[candidate].argmax(axis=1)]
            candidate = candidate[from_here[candidate, rarest] >= self.need[i]]
            overlap = held[candidate] @ self.sets[i]
            matched = wanted[candidate[overlap >= self.need[i]]]
            if not len(matched):
                continue
            if t.phrase:
                s = self.sequences[i]
                starts = word[(ranks[word] == s[0]) & (np.isin(block, matched) | np.isin(block - 1, matched))]
                ends = first[np.searchsorted(first, starts, side="right")]
                starts = starts[starts + len(s) <= ends]
                for k in range(1, len(s)):
                    starts = starts[ranks[starts + k] == s[k]]
                found += [(i, int(p), 1.0) for p in starts]
            else:
                text = np.searchsorted(base, matched, side="right") - 1
                starts = first[text] + np.maximum(0, (matched - base[text] - 1) * step)
                share = overlap[overlap >= self.need[i]] / self.size[i]
                found += [(i, int(p), float(c)) for p, c in zip(starts, share, strict=True)]
        return found


def word_frequencies(docs: DataFrame, templates: list[Template]) -> np.ndarray:
    """How often each template word occurs in the corpus (one number per word reaches the driver)."""
    matcher = Matcher(templates)
    size = len(matcher.vocabulary)
    back = np.argsort(matcher.rank)

    def run(batches):
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for part in slices(batch):
                ranks = matcher.known(split_words(part["text"], ALNUM).hashes)
                counts += np.bincount(ranks[ranks >= 0], minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(back), pa.array(counts)], names=["word", "n"])

    total = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    out = np.zeros(size, np.int64)
    for word, n in total.collect():
        out[word] = n
    return out


def scan_licenses(docs: DataFrame, templates: list[Template] = TEMPLATES) -> DataFrame:
    """All license mentions in ``docs(doc_id, text)``.

    Returns ``doc_id``, ``n_words`` and ``matches``: per match the label, the first word of the
    phrase or block, the containment, and whether the label was found as a phrase.
    """
    matcher = Matcher(templates, word_frequencies(docs, templates))

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                words = split_words(part["text"], ALNUM)
                found = sorted(matcher.find(matcher.known(words.hashes), words.first), key=lambda m: m[1])
                at = np.array([p for _, p, _ in found], np.int64)
                text = np.searchsorted(words.first, at, side="right") - 1
                rows = [
                    {"label": templates[i].label, "word": int(p - words.first[t]), "containment": c, "phrase": templates[i].phrase}
                    for (i, p, c), t in zip(found, text, strict=True)
                ]
                edges = np.searchsorted(text, np.arange(part.num_rows + 1))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(words.counts), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(rows, MATCH_TYPE))],
                    names=["doc_id", "n_words", "matches"],
                )

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, f"doc_id long, n_words long, matches {MATCHES}")
