"""Token counts of texts of any length, in bounded memory.

A text over ``CHUNK_BYTES`` is encoded in overlapping chunks. Where two chunks overlap,
both encodings have piece boundaries; a boundary that both share, and at which the
tokenizer surely cuts, makes the tokens left of it the first chunk's and those right of
it the second's. If the overlap holds no such boundary, it is doubled, up to the whole
rest of the text. The sum equals the count of the text encoded at once.

Defined cases: a null or empty text has 0 tokens and 0 bytes; repeated rows and rows
with a null id are counted like others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relkit.llm.codec import Pieces, pieces_of
from relkit.llm.textwords import slices, text_bytes

CHUNK_BYTES = 32_768
OVERLAP_BYTES = 512


def _chunk(pieces: Pieces, data: np.ndarray, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Piece boundaries and token counts of ``data[start:end]``; the ends move to whole characters."""
    while start < len(data) and data[start] & 0xC0 == 0x80:
        start += 1
    while end < len(data) and data[end] & 0xC0 == 0x80:
        end += 1
    part = data[start:end]
    slots, starts = pieces.split(part, np.array([0, len(part)]))
    return starts + start, pieces.sizes(slots)


def count_spliced(
    pieces: Pieces, data: np.ndarray, chunk: int = CHUNK_BYTES, overlap: int = OVERLAP_BYTES
) -> int:
    """Tokens of one long text, from overlapping chunks."""
    total, at, end = 0, 0, min(len(data), chunk + overlap)
    starts, sizes = _chunk(pieces, data, 0, end)
    while end < len(data):
        wide = overlap
        while True:
            begin = max(at + 1, end - wide)
            stop = min(len(data), begin + chunk + wide)
            after, after_sizes = _chunk(pieces, data, begin, stop)
            # the first boundary of a chunk is its edge, not a cut of the tokenizer
            shared = np.intersect1d(starts[1:], after[1:])
            if len(shared):
                break
            if end == len(data):
                return total + int(sizes.sum())
            wide *= 2
            end = min(len(data), end + wide)
            starts, sizes = _chunk(pieces, data, at, end)
        cut = shared[-1]
        total += int(sizes[starts < cut].sum())
        keep = after >= cut
        at, end, starts, sizes = int(cut), stop, after[keep], after_sizes[keep]
    return total + int(sizes.sum())


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``n_bytes``, ``n_tokens`` and whether they exceed ``limit``."""

    def run(batches):
        pieces = pieces_of(tokenizer_path)
        for batch in batches:
            for part in slices(batch):
                data, offsets = text_bytes(part["text"])
                n_bytes = np.diff(offsets)
                # long texts of a tokenizer without sure cuts go to the library whole
                long = (n_bytes > CHUNK_BYTES) & pieces.cuts
                short = part["text"].filter(pa.array(~long))
                counts = np.zeros(len(n_bytes), np.int64)
                counts[~long] = np.diff(pieces.encode(short)[1])
                for i in np.flatnonzero(long):
                    counts[i] = count_spliced(pieces, data[offsets[i] : offsets[i + 1]])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(n_bytes), pa.array(counts), pa.array(counts > limit)],
                    names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
                )

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
