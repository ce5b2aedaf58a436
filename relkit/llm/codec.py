"""Library tokenization at the cost of a corpus's distinct words.

A byte-level BPE tokenizer cuts a text before it merges bytes, and no token crosses
such a cut. At a single space between two visible characters, or at a comma after a letter,
the cut is certain, so
``encode(x + y) == encode(x) + encode(y)`` holds there. The encoder splits texts only at
those places, gives each distinct piece to the library once and reuses its ids. Ids are
therefore the library's own, special strings within texts included.
"""

from __future__ import annotations

import json
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from relkit.llm.textwords import BYTES, hash_runs, text_bytes

#: Distinct pieces that a worker remembers before it starts afresh (about 35 bytes each).
REMEMBERED = 3_000_000

#: Punctuation that always ends a word; an apostrophe does not.
STOPS = b',.;:!?)"'
LETTER = ((BYTES >= 0x41) & (BYTES <= 0x5A)) | ((BYTES >= 0x61) & (BYTES <= 0x7A))
VISIBLE = (BYTES > 0x20) & (BYTES < 0x7F)
#: First bytes of the characters that hold all white space beyond ASCII.
MAY_BE_SPACE = np.isin(BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


def sure_cuts(data: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Byte positions before which the tokenizer surely cuts.

    These are punctuation (``stops``) after an ASCII letter, and spaces where the byte before
    is a visible ASCII character, or the byte after is one and the space is the last of its
    run, which its left neighbour (not an ASCII space) shows.
    """
    at = np.flatnonzero(data[1:-1] == 0x20) + 1
    before, after = data[at - 1], data[at + 1]
    solid = VISIBLE[before] & (VISIBLE[after] | ((after >= 0x80) & ~MAY_BE_SPACE[after]))
    ended = np.flatnonzero(stops[data[1:]] & LETTER[data[:-1]]) + 1
    return np.concatenate([at[solid | ((before >= 0x80) & VISIBLE[after])], ended])


class Pieces:
    """The library's ids for texts, through a memory of distinct pieces."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        cutter = spec.get("pre_tokenizer") or {}
        self.cuts = (
            spec.get("normalizer") is None and cutter.get("type") == "ByteLevel"
            and cutter.get("use_regex", True) and not cutter.get("add_prefix_space")
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in spec.get("added_tokens", []))
        )
        special = "".join(t["content"] for t in spec.get("added_tokens", [])).encode()
        self.stops = np.isin(BYTES, [b for b in STOPS if b not in special])
        self.forget()

    def forget(self) -> None:
        self.keys, self.slots = np.empty(0, np.uint64), np.empty(0, np.int32)  # sorted by key
        self.starts, self.ids = np.zeros(1 << 16, np.int64), np.zeros(1 << 18, np.uint32)

    def learn(self, pieces: list[str], n: int) -> None:
        """Keep the ids of new pieces in the slots from ``n`` on."""
        for a in range(0, len(pieces), 10_000):
            got = [e.ids for e in self.library.encode_batch_fast(pieces[a : a + 10_000], add_special_tokens=False)]
            lengths = np.array([len(x) for x in got])
            while n + len(got) + 1 > len(self.starts):
                self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
            self.starts[n + 1 : n + len(got) + 1] = self.starts[n] + np.cumsum(lengths)
            end = self.starts[n + len(got)]
            while end > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            self.ids[self.starts[n] : end] = np.fromiter(chain.from_iterable(got), np.uint32)
            n += len(got)

    def split(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slots of all pieces of the texts in ``data``, and each piece's first byte."""
        cuts = sure_cuts(data, self.stops) if self.cuts and len(data) > 2 else np.empty(0, np.int64)
        begins = np.zeros(len(data), bool)
        begins[cuts] = begins[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(begins)
        if not len(starts):
            return np.empty(0, np.int64), starts
        ends = np.append(starts[1:], len(data))
        keys, first, inverse = np.unique(hash_runs(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.slots) + len(keys) > REMEMBERED:
            self.forget()
        at = np.searchsorted(self.keys, keys)
        new = np.flatnonzero(self.keys[np.minimum(at, len(self.keys) - 1)] != keys) if len(self.keys) else np.arange(len(keys))
        if len(new):
            raw, n = data.tobytes(), len(self.slots)
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
            self.learn([raw[a:b].decode() for a, b in spans], n)
            self.keys = np.insert(self.keys, at[new], keys[new])
            self.slots = np.insert(self.slots, at[new], np.arange(n, n + len(new)))
            at = np.searchsorted(self.keys, keys)
        return self.slots[at][inverse], starts

    def sizes(self, slots: np.ndarray) -> np.ndarray:
        return self.starts[slots + 1] - self.starts[slots]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and each text's first one (one more entry than texts)."""
        data, offsets = text_bytes(texts)
        slots, starts = self.split(data, offsets)
        sizes = self.sizes(slots)
        total = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(self.starts[slots] - total[:-1], sizes) + np.arange(total[-1])
        return self.ids[at], total[np.searchsorted(starts, offsets)]


_pieces: dict[str, Pieces] = {}


def pieces_of(path: str) -> Pieces:
    """The encoder of a tokenizer file; a worker keeps it between tasks."""
    if path not in _pieces:
        _pieces[path] = Pieces(path)
    return _pieces[path]
