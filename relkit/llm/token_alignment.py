"""Alignment of a corpus's tokens under two tokenizers, and how often their entries meet.

Both tokenizers cut the same bytes. Places where tokens of both end cut a text into groups, and
two tokens whose bytes overlap are linked. Most groups hold one token of either side:

1. An identity map gives, for each entry of the first vocabulary, the entry of the second with
   the same bytes. Groups that it explains are counted in one vector per task, as long as the vocabulary.
2. Only the links of other groups become id pairs, one row for each pair in a slice of texts.
3. The counts of identity pairs, and the highest count of each second entry, are vectors that go
   to every task. Their size follows the vocabularies, not the corpus. So do the counts of the most
   frequent other pairs, up to a fixed number. They would be the hot keys of a join.
4. The rows of all rarer pairs are joined with the corpus-wide counts and summed per text.

Texts are encoded once; their ids are stored in the shared folder and read again for the counts.

Defined cases: null and empty texts have no tokens. Neither have texts that a tokenizer's entries do not
spell byte for byte (as with the word-start character U+2581). Rows with null or repeated ids get their
own result, and other columns of the input are ignored.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from relkit.llm.codec import Pieces
from relkit.llm.textwords import hash_runs, slices, text_bytes
from relkit.sources.snapshots import SnapshotStore

SPACE = "▁"
#: Bytes of text that are encoded at a time, and whose tokens are aligned at a time, to bound a task's memory.
ENCODED_BYTES, ALIGNED_BYTES = 300_000, 900_000
#: Distinct pieces whose ids a worker remembers, about.
REMEMBERED = 500_000
#: Frequent id pairs whose counts go to every task, at most; the others are joined.
FREQUENT_PAIRS = 250_000


class Entries(NamedTuple):
    """The bytes of a vocabulary's entries, one after the other."""

    data: np.ndarray
    start: np.ndarray
    length: np.ndarray

    @classmethod
    def of(cls, entries: list[bytes]) -> Entries:
        length = np.array([len(x) for x in entries], np.int64)
        return cls(np.frombuffer(b"".join(entries), np.uint8), np.cumsum(length) - length, length)

    def pack(self, ids: np.ndarray) -> pa.Array:
        """One row that holds all ``ids`` as the bytes of the smallest type that fits the vocabulary."""
        return pa.array([ids.astype(self.kind).tobytes()], pa.binary())

    def unpack(self, row: pa.Scalar) -> np.ndarray:
        return np.frombuffer(row.as_buffer(), self.kind).astype(np.int64)

    @property
    def kind(self) -> np.dtype:
        return np.min_scalar_type(max(len(self.length) - 1, 0))

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """The joined bytes of ``ids``."""
        n = self.length[ids]
        return self.data[np.repeat(self.start[ids] - np.cumsum(n) + n, n) + np.arange(n.sum())]


def byte_level_entries(path: str) -> list[bytes]:
    """The bytes of a byte-level BPE vocabulary, whose entries write each byte as one visible character."""
    library = Tokenizer.from_file(path)
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    added = {i: t.content.encode() for i, t in library.get_added_tokens_decoder().items()}
    vocabulary = library.get_vocab()
    out = [b""] * (max(vocabulary.values()) + 1)
    for entry, i in vocabulary.items():
        out[i] = added[i] if i in added else bytes(byte[c] for c in entry)
    return out


def piece_entries(model: SentencePieceProcessor) -> list[bytes]:
    """The bytes of a SentencePiece vocabulary; control entries spell nothing."""
    out = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            out.append(bytes([int(piece[3:5], 16)]))
        else:
            out.append(b"" if model.is_control(i) or model.is_unknown(i) else piece.replace(SPACE, " ").encode())
    return out


def identity_map(first: list[bytes], model: SentencePieceProcessor, second: list[bytes]) -> np.ndarray:
    """For each entry of ``first``, the one of ``second`` with the same bytes, or -1; whole pieces go before single bytes."""
    ids = {x: i for i, x in enumerate(second) if x and model.is_byte(i)}
    ids |= {x: i for i, x in enumerate(second) if x and not model.is_byte(i)}
    return np.array([ids.get(x, -1) for x in first], np.int64)


class Encoders:
    """Both tokenizers with their vocabularies."""

    def __init__(self, bpe_path: str, piece_path: str):
        self.bpe = Pieces(bpe_path)
        self.bpe.library.encode_special_tokens = True
        self.model = SentencePieceProcessor(model_file=piece_path)
        first, second = byte_level_entries(bpe_path), piece_entries(self.model)
        self.a, self.b = Entries.of(first), Entries.of(second)
        self.same = identity_map(first, self.model, second)
        self.cuts = not any(b" " in x.lstrip(b" ") for x in second)
        self.space = self.model.piece_to_id(SPACE)

    def encode_pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """SentencePiece ids of texts that all start with a space, and each text's first id.

        If no entry holds a space after another character, a token never spans the place before a
        space that follows a word, so distinct words are encoded once.
        """
        begins = np.zeros(len(data), bool)
        if self.cuts:
            begins[1:] = (data[1:] == 0x20) & (data[:-1] != 0x20)
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(begins)
        if not len(starts):
            return np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
        ends = np.append(starts[1:], len(data))
        _, one, word = np.unique(hash_runs(data, starts, ends), return_index=True, return_inverse=True)
        raw = data.tobytes()
        # the library adds the first space itself, but not to an empty text
        texts = [raw[s + 1 : e].decode() for s, e in zip(starts[one].tolist(), ends[one].tolist(), strict=True)]
        got = [ids or [self.space] for ids in self.model.encode(texts, num_threads=1)]
        length = np.array([len(x) for x in got])
        ids, first = np.concatenate([np.array(x, np.int64) for x in got]), np.cumsum(length) - length
        n = length[word]
        total = np.concatenate([[0], np.cumsum(n)])
        return ids[np.repeat(first[word] - total[:-1], n) + np.arange(total[-1])], total[np.searchsorted(starts, offsets)]

    def encode(self, rows: pa.RecordBatch):
        """Ids of both sides, and each side's number of ids per text."""
        parts = [self.encode_texts(part["text"]) for part in slices(rows, size=ENCODED_BYTES)]
        return [[np.concatenate(x) for x in zip(*side, strict=True)] for side in zip(*parts, strict=True)]

    def encode_texts(self, texts: pa.Array):
        """Ids of both sides, and each side's number of ids per text. Texts that either side does not spell have none."""
        texts, space, none = pc.fill_null(texts, "").cast(pa.large_string()), *(pa.scalar(x, pa.large_string()) for x in (" ", ""))
        texts = pc.if_else(pc.equal(texts, none), none, pc.binary_join_element_wise(space, texts, none))
        data, offsets = text_bytes(texts)
        size = np.diff(offsets)
        sides, good = [], np.ones(len(size), bool)
        for entries, (ids, first) in ((self.a, self.bpe.encode(texts)), (self.b, self.encode_pieces(data, offsets))):
            ids, n = ids.astype(np.int64), np.diff(first)
            text = np.repeat(np.arange(len(n)), n)
            fits = np.bincount(text, entries.length[ids], len(n)) == size
            wrong = entries.spell(ids[fits[text]]) != data[np.repeat(fits, size)]
            fits[np.repeat(np.arange(len(n)), size * fits)[wrong]] = False
            good &= fits
            sides.append((ids, n, text))
        if len(self.bpe.slots) > REMEMBERED:
            self.bpe.forget()
        return [(ids[good[text]], n * good) for ids, n, text in sides]


class Links(NamedTuple):
    """Links of a slice's tokens, in text order; ``a`` and ``b`` are token numbers."""

    a: np.ndarray
    b: np.ndarray
    group: np.ndarray
    group_a: np.ndarray  # the group of each token
    group_b: np.ndarray
    sole: np.ndarray  # whether the group has one token of either side


def link(length_a: np.ndarray, length_b: np.ndarray) -> Links:
    """Link the tokens of two cuts of the same bytes.

    Between two neighbouring ends, whichever side they are of, lies one overlap of one token of either side.
    """
    total = int(length_a.sum())
    at_a, at_b = np.zeros(total + 1, bool), np.zeros(total + 1, bool)
    ends_a, ends_b = np.cumsum(length_a), np.cumsum(length_b)
    at_a[ends_a], at_b[ends_b] = True, True
    ends, both = np.flatnonzero(at_a | at_b), at_a & at_b
    a, b, group = (np.cumsum(x)[ends] - x[ends] for x in (at_a, at_b, both))
    before = np.cumsum(both) - both
    sole = np.bincount(group)[group] == 1 if len(group) else both[:0]
    return Links(a, b, group, before[ends_a], before[ends_b], sole)


_encoders: dict[tuple[str, str], Encoders] = {}


def encoders(*paths: str) -> Encoders:
    """The encoders of two tokenizer files; a worker keeps them between tasks."""
    if paths not in _encoders:
        _encoders[paths] = Encoders(*paths)
    return _encoders[paths]


def _list(values: np.ndarray, kind) -> pa.ListArray:
    """One row that holds all ``values``."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))


def _lists(values: np.ndarray, starts: np.ndarray, kind) -> pa.ListArray:
    """``values`` in lists that begin at ``starts``."""
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)), pa.int32()), pa.array(values, kind))


def _encoded(paths: tuple[str, str]):
    """Per slice of texts: the ids of both sides, counts of identity pairs, and all other pairs with their texts.

    Of groups that the identity map explains, only the first side's ids are stored. Ids are packed, since Spark
    reads an array of a slice's ids with two more numbers for each of them.
    """

    def run(batches):
        both, number = encoders(*paths), TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, size=ALIGNED_BYTES):
                (a, n_a), (b, n_b) = both.encode(part)
                links = link(both.a.length[a], both.b.length[b])
                exact = links.sole & (both.same[a[links.a]] == b[links.b])
                same, met = np.unique(a[links.a[exact]], return_counts=True)
                plain_a, plain_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
                plain_a[links.a[exact]] = plain_b[links.b[exact]] = True

                text = np.repeat(np.arange(len(n_a)), n_a)[links.a[~exact]]
                pairs = a[links.a[~exact]] << 32 | b[links.b[~exact]]
                order = np.lexsort((text, pairs))
                pairs, text = pairs[order], text[order]
                places = np.flatnonzero((np.diff(pairs, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
                times = np.diff(places, append=len(pairs))
                firsts = np.flatnonzero(np.diff(pairs[places], prepend=-1))
                other = pa.StructArray.from_arrays(
                    [pa.array(pairs[places][firsts]), _lists(text[places], firsts, pa.int32()), _lists(times, firsts, pa.int32())],
                    names=["pair", "texts", "times"],
                )
                docs, others = (pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (part["doc_id"], other))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), docs, _list(n_a, pa.int32()), _list(n_b, pa.int32()), both.a.pack(a), both.b.pack(b[~plain_b]),
                     pa.array([np.packbits(plain_a).tobytes()]), pa.array([np.packbits(plain_b).tobytes()]),
                     _list(same, pa.int32()), _list(met, pa.int64()), others],
                    names=["slice", "doc_id", "n_a", "n_b", "a", "b", "plain_a", "plain_b", "same", "met", "others"],
                )
                number += 1

    return run


def _identity_counts(paths: tuple[str, str]):
    """One vector of counts per task, as the pairs that it stands for."""

    def run(batches):
        same = encoders(*paths).same
        counts = np.zeros(len(same), np.int64)
        for batch in batches:
            np.add.at(counts, batch["same"].flatten().to_numpy(), batch["met"].flatten().to_numpy())
        ids = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(ids << 32 | same[ids]), pa.array(counts[ids])], names=["pair", "n"])

    return run


def written_groups(a, b, links: Links, last: np.ndarray, digits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The groups as ``a1,a2|b1;a3|b2``: all bytes, and how many each group has. ``last`` marks the last group of a text."""
    groups = len(last)
    n_a, n_b = np.bincount(links.group_a, minlength=groups), np.bincount(links.group_b, minlength=groups)
    before_a, before_b = np.cumsum(n_a), np.cumsum(n_b) - n_b
    signs = np.zeros((len(a) + len(b), digits.shape[1] + 1), np.uint8)
    place_a = np.arange(len(a)) + before_b[links.group_a]
    place_b = np.arange(len(b)) + before_a[links.group_b]
    signs[place_a, :-1], signs[place_b, :-1] = digits[a], digits[b]
    signs[:, -1] = ord(",")
    signs[place_a[before_a - 1], -1] = ord("|")
    signs[place_b[np.cumsum(n_b) - 1], -1] = np.where(last, 0, ord(";"))
    used = np.count_nonzero(signs, axis=1)
    return signs[signs != 0], np.add.reduceat(used, before_a - n_a + before_b) if groups else used


def _per_text(texts: np.ndarray, n: int) -> pa.Array:
    """How often each of ``n`` texts occurs in ``texts``."""
    return pa.array(np.bincount(texts, minlength=n).astype(np.int64))


def look_up(pairs: np.ndarray, known: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The count of each pair, and 0 for those not in the sorted ``known``."""
    if not len(known):
        return np.zeros(len(pairs), np.int64)
    at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
    return np.where(known[at] == pairs, counts[at], 0)


def _scored(paths: tuple[str, str], identity, best, frequent):
    """Per text: its groups and links, and the counts of identity pairs and of frequent pairs."""

    def run(batches):
        both = encoders(*paths)
        both.bpe.forget()  # nothing is left to encode
        most = max(len(both.a.length), len(both.b.length))
        digits = np.array([str(i).encode() for i in range(most)]).view(np.uint8).reshape(most, -1)
        for batch in batches:
            for row in range(batch.num_rows):
                n_a, n_b = (batch[c][row].values.to_numpy().astype(np.int64) for c in ("n_a", "n_b"))
                a, other = both.a.unpack(batch["a"][row]), both.b.unpack(batch["b"][row])
                plain_a, plain_b = (
                    np.unpackbits(np.frombuffer(batch[c][row].as_buffer(), np.uint8), count=n.sum()).astype(bool)
                    for c, n in (("plain_a", n_a), ("plain_b", n_b))
                )
                b = np.empty(len(plain_b), np.int64)
                b[plain_b], b[~plain_b] = both.same[a[plain_a]], other
                links = link(both.a.length[a], both.b.length[b])
                text, n = np.repeat(np.arange(len(n_a)), n_a), len(n_a)
                of_group = np.zeros(int(links.group_a.max(initial=-1)) + 1, np.int64)
                of_group[links.group_a] = text
                written, size = written_groups(a, b, links, np.diff(of_group, append=-1) != 0, digits)
                ends = np.concatenate([[0], np.cumsum(np.bincount(of_group, size, n).astype(np.int64))])
                texts = pa.LargeStringArray.from_buffers(n, pa.py_buffer(ends), pa.py_buffer(written))
                plain = plain_a[links.a]
                count = np.where(plain, identity.value[a[links.a]], 0)
                count[~plain] = look_up(a[links.a[~plain]] << 32 | b[links.b[~plain]], *frequent.value)
                sums = np.zeros(n, np.int64)
                np.add.at(sums, text[links.a], count)
                top = (count > 0) & (count == best.value[b[links.b]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, batch["slice"][row].as_py())), pa.array(np.arange(n, dtype=np.int32)), batch["doc_id"][row].values,
                     pa.array(n_a), pa.array(n_b), _per_text(of_group, n), _per_text(text[links.a], n),
                     _per_text(text[links.a][top], n), pa.array(sums), texts.cast(pa.string())],
                    names=["slice", "text", "doc_id", "n_a", "n_b", "n_groups", "n_links", "known_best", "known_sum", "groups"],
                )

    return run


def _vector(rows: DataFrame, size: int) -> np.ndarray:
    """``rows(id, n)`` as a vector; there are at most ``size`` ids."""
    rows, out = rows.toArrow(), np.zeros(size, np.int64)
    out[rows[0].to_numpy()] = rows[1].to_numpy()
    return out


def least_frequent_count(counts: DataFrame, most: int) -> int:
    """The smallest power of two that at most ``most`` rows of ``counts(n)`` reach."""
    size = F.length(F.bin("n"))  # at most 64 groups
    held = 0
    for row in counts.groupBy(size.alias("bits")).count().orderBy(F.desc("bits")).collect():
        held += row["count"]
        if held > most:
            return 1 << row["bits"]
    return 1


def align_tokens(docs: DataFrame, bpe_path: str, piece_path: str, out_dir: str | None = None, digest: bool = False) -> DataFrame:
    """Align the tokens of a byte-level BPE tokenizer (a) with those of a SentencePiece model (b).

    ``docs`` has ``doc_id`` (a number) and ``text``. Both encode a space and the text, and take special
    tokens' strings as plain text. Returns per row ``doc_id``, ``n_a``, ``n_b``, ``n_groups``,
    ``n_links``, ``n_best`` (links whose id pair is, in the whole corpus, the most frequent one of its b id),
    ``count_sum`` (the corpus-wide counts of the links' pairs) and ``groups`` (``a1,a2|b1;a3|b2,b3``). With
    ``digest``, that string's SHA-256 takes its place, which keeps the long strings out of the last shuffle.
    Intermediate tables go to ``out_dir``, or to the shared checkpoint folder.
    """
    spark, paths = docs.sparkSession, (bpe_path, piece_path)
    store = SnapshotStore(spark, "token_alignment", out_dir)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    encoded = store.write(
        docs.mapInArrow(
            _encoded(paths),
            "slice long, doc_id array<long>, n_a array<int>, n_b array<int>, a binary, b binary, plain_a binary, plain_b binary, "
            "same array<int>, met array<long>, others array<struct<pair:long,texts:array<int>,times:array<int>>>",
        ),
        "encoded",
    )
    identity = encoded.select("same", "met").mapInArrow(_identity_counts(paths), "pair long, n long")
    other = encoded.select("slice", F.explode("others").alias("x")).select("slice", "x.*")
    met = F.aggregate("times", F.lit(0).cast("long"), lambda n, t: n + t)
    counts = store.write(
        identity.select("pair", "n", F.lit(True).alias("plain")).union(other.select("pair", met.alias("n"), F.lit(False)))
        .groupBy("pair").agg(F.sum("n").alias("n"), F.max("plain").alias("plain"), F.max(~F.col("plain")).alias("other")),
        "counts",
    )
    both = encoders(*paths)
    first, second = F.shiftright("pair", 32), F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    best = counts.groupBy(second.alias("b")).agg(F.max("n").alias("most"))
    exact, highest = _vector(counts.where("plain").select(first, "n"), len(both.a.length)), _vector(best, len(both.b.length))

    others = counts.where("other")
    least = least_frequent_count(others, FREQUENT_PAIRS)
    often = others.where(F.col("n") >= least).select("pair", "n")
    pairs, n = (x.to_numpy() for x in often.orderBy("pair").toArrow())

    # one row for each entry of the second vocabulary, whatever the corpus
    rare = others.where(F.col("n") < least).withColumn("b", second).join(F.broadcast(best), "b")
    sums = (
        other.join(F.broadcast(often.select("pair")), "pair", "left_anti")
        .join(rare.select("pair", "n", (F.col("n") == F.col("most")).alias("top")), "pair").select("slice", "n", "top", F.explode(F.arrays_zip("texts", "times")).alias("x"))
        .groupBy("slice", F.col("x.texts").alias("text"))
        .agg(F.sum(F.when(F.col("top"), F.col("x.times")).otherwise(0)).alias("other_best"), F.sum(F.col("n") * F.col("x.times")).alias("other_sum"))
    )
    broadcast = spark.sparkContext.broadcast
    texts = encoded.select("slice", "doc_id", "n_a", "n_b", "a", "b", "plain_a", "plain_b").mapInArrow(
        _scored(paths, broadcast(exact), broadcast(highest), broadcast((pairs, n))),
        "slice long, text int, doc_id long, n_a long, n_b long, n_groups long, n_links long, known_best long, known_sum long, groups string",
    )
    if digest:
        texts = texts.withColumn("groups", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)))
    return texts.join(sums, ["slice", "text"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("known_best") + F.coalesce("other_best", F.lit(0))).alias("n_best"),
        (F.col("known_sum") + F.coalesce("other_sum", F.lit(0))).alias("count_sum"), "groups",
    )
