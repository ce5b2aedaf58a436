"""SentencePiece encoding and decoding with a relational lattice.

Texts are cut into words wherever no piece of the vocabulary can span, as before a space, and
each distinct word of the corpus is encoded once:

1. every substring up to the longest piece's length is a row, and an equi-join with the piece
   table keeps those that are pieces: the edges of the word's lattice;
2. the edges are grouped by word, and a fold over them (Spark's ``aggregate``) finds the
   path. A character that no piece covers becomes its UTF-8 bytes' pieces.

For unigram models, the best path has the highest sum of scores. A BPE model's scores rank
merges and are no probabilities, so there the fold takes the edges in the order of their ranks
and merges where an edge joins two pieces. Both give the SentencePiece library's own ids.
The rare words of over ``LONGEST_WORD`` characters go to that library whole.

The most frequent ``BROADCAST_WORDS`` words go to the tasks that encode the texts. Texts with
other words get those through a join. Which way a word takes does not change the result.

Defined cases: a null or empty text has no pieces and decodes to an empty text; repeated rows
and null ids get results like others.
"""

from __future__ import annotations

from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from relkit.llm.textwords import hash_runs, slices, text_bytes
from relkit.sources.snapshots import SnapshotStore

#: Words that are broadcast, at most (some 20 bytes each).
BROADCAST_WORDS = 3_000_000
#: Characters of a word whose places fit the bits of one number.
LONGEST_WORD = 61
#: Texts that are decoded or completed at a time, to bound a task's memory.
ROWS = 500
#: Texts are cut into words in slices of so many bytes, as the work on a byte takes some 60 bytes of memory.
CUT_BYTES = 500_000
#: Slices of text whose words are summed before they are shuffled.
SUMMED = 16
SPACE = "▁"
MISSING = -1
DECODED = "doc_id long, ids array<int>, text string"


def piece_table(spark: SparkSession, model_path: str) -> DataFrame:
    """The vocabulary as rows: ``id``, ``piece``, ``score``, ``rank`` (0 for the highest score) and ``kind`` (piece, byte or control)."""
    model = SentencePieceProcessor(model_file=model_path)
    scores = [model.get_score(i) for i in range(model.get_piece_size())]
    rank = {s: i for i, s in enumerate(sorted(set(scores), reverse=True))}
    rows = []
    for i, score in enumerate(scores):
        kind = "byte" if model.is_byte(i) else "control" if model.is_control(i) or model.is_unknown(i) or model.is_unused(i) else "piece"
        rows.append((i, model.id_to_piece(i), score, rank[score], kind))
    return spark.createDataFrame(rows, "id int, piece string, score double, rank long, kind string")


def _edges(words: DataFrame, pieces: DataFrame, longest: int) -> DataFrame:
    """One row for each substring of a word that is a piece, and for each character that is none (null ``id``)."""
    spans = words.select("*", F.explode_outer(F.expr("sequence(0, length(word) - 1)")).alias("start")).select(
        "*", F.explode(F.expr(f"sequence(1, least({longest}, length(word) - start))")).alias("len")
    ).withColumn("piece", F.expr("substring(word, start + 1, len)"))
    # the vocabulary's size does not follow the data
    return spans.join(F.broadcast(pieces.where("kind = 'piece'").drop("kind")), "piece", "left").where("id is not null or len = 1")


def _merged(edges: DataFrame, first_byte: int) -> DataFrame:
    """The ids that are left after merging neighbours in the order of the pieces' ranks.

    An edge is one number. From the highest bits down, it has the rank, 6 bits each for start and
    length, a bit that marks a character without a piece, and 32 bits for the id or that
    character's UTF-8 bytes. The fold's state has a bit for each place where a piece of the word
    begins or ends. An edge merges two pieces if its ends and one place between them are such places.
    """
    raw = "4294967296 + cast(conv(hex(encode(piece, 'utf-8')), 16, 10) as long)"
    edge = f"shiftleft((coalesce(rank, 0) * 64 + start) * 64 + len, 33) + if(id is null, {raw}, id)"
    lattice = edges.select("hash", "n", F.expr(edge).alias("edge")).groupBy("hash", "n").agg(F.sort_array(F.collect_list("edge")).alias("edges"))
    start, length = "cast(shiftright(e, 39) & 63 as int)", "cast(shiftright(e, 33) & 63 as int)"
    ends = f"shiftleft(shiftleft(1L, {length}) + 1, {start})"
    inner = f"shiftleft(shiftleft(1L, {length}) - 2, {start})"
    # the path's edges without their ranks, which puts them in the word's order
    path = f"""aggregate(edges, -1L,
        (s, e) -> if(bit_count(s & {inner}) = 1 and s & {ends} = {ends}, s & ~{inner}, s),
        s -> sort_array(transform(filter(edges, e -> s & ({ends} | {inner}) = {ends}), e -> e & (shiftleft(1L, 45) - 1))))"""
    octets = "sequence(if(e & 4294967040 = 0, 0, if(e & 4294901760 = 0, 1, if(e & 4278190080 = 0, 2, 3))), 0, -1)"
    ids = f"""if(e & 4294967296 = 0, array(cast(e & 4294967295 as int)),
        transform({octets}, i -> cast({first_byte} + (shiftright(e, 8 * i) & 255) as int)))"""
    return lattice.select("hash", "n", F.expr(f"flatten(transform({path}, e -> {ids}))").alias("ids"))


def _best(edges: DataFrame, longest: int, first_byte: int) -> DataFrame:
    """The ids of the path with the highest sum of scores (Viterbi)."""
    edge = F.struct((F.col("start") + F.col("len")).alias("end"), "len", F.coalesce("id", F.lit(MISSING)).alias("id"), F.coalesce("score", F.lit(-1e8)).alias("score"))
    lattice = edges.groupBy("hash", "word", "n").agg(F.array_sort(F.collect_list(edge)).alias("edges"))
    # the state holds, newest first, the scores of the last positions, and the edge chosen for each position
    none = "cast(array() as array<struct<len:int,id:int>>)"
    forward = f"""aggregate(edges,
        named_struct('at', 0, 'near', array(0D), 'best', cast(null as double), 'edge', cast(null as struct<len:int,id:int>), 'path', {none}),
        (s, e) -> if(s.at = e.end,
            if(s.near[e.len - 1] + e.score > s.best,
                named_struct('at', s.at, 'near', s.near, 'best', s.near[e.len - 1] + e.score, 'edge', named_struct('len', e.len, 'id', e.id), 'path', s.path), s),
            named_struct('at', e.end,
                'near', if(s.at = 0, s.near, slice(concat(array(s.best), s.near), 1, {longest})),
                'best', if(s.at = 0, s.near, concat(array(s.best), s.near))[e.len - 1] + e.score,
                'edge', named_struct('len', e.len, 'id', e.id),
                'path', if(s.at = 0, s.path, concat(s.path, array(s.edge))))),
        s -> concat(s.path, array(s.edge)))"""
    backward = """aggregate(path, named_struct('at', size(path), 'ends', cast(array() as array<int>)),
        (s, e) -> if(s.at = 0, s, named_struct('at', s.at - path[s.at - 1].len, 'ends', concat(s.ends, array(s.at)))),
        s -> transform(reverse(s.ends), e -> struct(e as end, path[e - 1].id as id)))"""
    raw = f"""flatten(transform(path, p -> if(p.id >= 0, array(p.id),
        transform(sequence(1, octet_length(substring(word, p.end, 1))),
            i -> {first_byte} + cast(conv(substring(hex(encode(substring(word, p.end, 1), 'utf-8')), 2 * i - 1, 2), 16, 10) as int)))))"""
    path = lattice.withColumn("path", F.expr(forward)).select("hash", "word", "n", F.expr(backward).alias("path"))
    return path.select("hash", "n", F.expr(raw).alias("ids"))


def _by_library(model_path: str):
    """Encode whole words with the SentencePiece library."""

    def run(batches):
        model = SentencePieceProcessor(model_file=model_path)
        lead = len(model.encode("\n"))  # no piece spans a line's end
        for batch in batches:
            ids = [model.encode("\n" + w.replace(SPACE, " "))[lead:] for w in batch["word"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["hash"], batch["n"], pa.array(ids, pa.list_(pa.int32()))], names=["hash", "n", "ids"])

    return run


def encode_words(words: DataFrame, model_path: str, merges: bool = True) -> DataFrame:
    """``hash``, ``n`` and ``ids`` of the distinct rows of ``words(hash, word, n)``.

    Both ways read ``words`` alike down to its shuffle, so Spark counts the words of the texts once. A filter
    by ``word`` alone would run before the shuffle and make it two, hence ``length`` also reads ``n``.
    """
    pieces = piece_table(words.sparkSession, model_path)
    longest = pieces.where("kind = 'piece'").agg(F.max(F.length("piece"))).first()[0]
    first_byte = pieces.where("kind = 'byte'").agg(F.min("id")).first()[0] or 0
    length = F.when(F.col("n") > 0, F.length("word"))
    edges = _edges(words.where(length <= LONGEST_WORD), pieces, longest)
    short = _merged(edges, first_byte) if merges else _best(edges, longest, first_byte)
    long = words.where(length > LONGEST_WORD).mapInArrow(_by_library(model_path), "hash long, n long, ids array<int>")
    return short.union(long)


def neighbours(model_path: str) -> np.ndarray:
    """Which bytes stand next to each other in any piece; elsewhere, a text can be cut."""
    model, joined = SentencePieceProcessor(model_file=model_path), np.zeros((256, 256), bool)
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        for text in (piece, piece.replace(SPACE, " ")):
            data = np.frombuffer(text.encode(), np.uint8)
            joined[data[:-1], data[1:]] = True
    joined[:, 0x80:0xC0] = True  # within a character
    return joined


def _words(texts: pa.Array, joined: np.ndarray):
    """Hashes of all words, their byte spans, the first word of each text, and the bytes."""
    texts = texts.fill_null("")
    marked = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
    data, offsets = text_bytes(marked)
    new = np.ones(len(data), bool)
    new[1:] = ~joined[data[:-1], data[1:]]
    new[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(data))[: len(starts)]
    return (hash_runs(data, starts, ends) >> np.uint64(1)).astype(np.int64), starts, ends, np.searchsorted(starts, offsets), data


def distinct_words(docs: DataFrame, joined: np.ndarray) -> DataFrame:
    """``hash``, ``word`` (with the model's space sign) and the number of occurrences."""

    def count(part):
        hashes, starts, ends, _, data = _words(part["text"], joined)
        hashes, first, n = np.unique(hashes, return_index=True, return_counts=True)
        raw = data.tobytes()
        words = [raw[a:b].decode().replace(" ", SPACE) for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
        return pa.table({"hash": hashes, "word": pa.array(words, pa.string()), "n": n})

    def run(batches):
        for batch in batches:
            for parts in batched(slices(batch, size=CUT_BYTES), SUMMED):
                counts = pa.concat_tables(map(count, parts)).group_by(["hash", "word"]).aggregate([("n", "sum")])
                yield from counts.select(["hash", "word", "n_sum"]).rename_columns(["hash", "word", "n"]).to_batches()

    # dealt by hash alone, the words stay where their edges are grouped later
    return docs.mapInArrow(run, "hash long, word string, n long").repartition("hash").groupBy("hash", "word").agg(F.sum("n").alias("n"))


class Dictionary:
    """Encoded words as sorted arrays."""

    def __init__(self, table: pa.Table):
        table = table.take(pc.sort_indices(table["hash"])).combine_chunks()
        ids = table["ids"].combine_chunks()
        self.hashes, self.starts = table["hash"].to_numpy(), ids.offsets.to_numpy()
        values = ids.values.to_numpy()
        self.ids = values.astype(np.min_scalar_type(values.max(initial=0)))

    def ids_of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All words' ids in a row and each word's number of ids; an unknown word has the id -1."""
        if not len(self.hashes):
            return np.full(len(words), MISSING, np.int32), np.ones(len(words), np.int64)
        distinct, inverse = np.unique(words, return_inverse=True)
        at = np.minimum(np.searchsorted(self.hashes, distinct), len(self.hashes) - 1)
        at, known = at[inverse], (self.hashes[at] == distinct)[inverse]
        sizes = np.where(known, self.starts[at + 1] - self.starts[at], 1).astype(np.int64)
        begins = np.cumsum(sizes) - sizes
        take = np.repeat(np.where(known, self.starts[at], 0) - begins, sizes) + np.arange(sizes.sum())
        return np.where(np.repeat(known, sizes), self.ids[take].astype(np.int32), np.int32(MISSING)), sizes


def _short(batches):
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)


def encode_slices(dictionary, joined):
    """Ids of the texts from the broadcast ``dictionary``, with the hashes of the words that it lacks."""
    def run(batches):
        for batch in batches:
            for part in slices(batch, size=CUT_BYTES):
                hashes, _, _, first, _ = _words(part["text"], joined)
                ids, sizes = dictionary.value.ids_of(hashes)
                total = np.concatenate([[0], np.cumsum(sizes)])
                unknown = np.flatnonzero(ids[total[:-1]] == MISSING) if len(hashes) else np.empty(0, np.int64)
                key = hash_runs(*(lambda d, o: (d, o[:-1], o[1:]))(*text_bytes(pc.binary_join_element_wise(part["text"].fill_null(""), ".", ""))))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(key.astype(np.int64)), pa.ListArray.from_arrays(pa.array(total[first], pa.int32()), pa.array(ids)),
                     pa.ListArray.from_arrays(pa.array(np.searchsorted(unknown, first), pa.int32()), pa.array(hashes[unknown]))],
                    names=["doc_id", "key", "ids", "missing"],
                )

    return run


def _fill(batches):
    """Put the joined words' ids where the texts have gaps."""
    for batch in _short(batches):
        out = []
        for ids, missing, found in zip(*(batch[c].to_pylist() for c in ("ids", "missing", "found")), strict=True):
            known, gaps = {w["hash"]: w["ids"] for w in found}, iter(missing)
            out.append([i for x in ids for i in (known[next(gaps)] if x == MISSING else (x,))])
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(out, pa.list_(pa.int32()))], names=["doc_id", "ids"])


def encode_texts(
    docs: DataFrame, model_path: str, merges: bool = True, broadcast_words: int = BROADCAST_WORDS, out_dir: str | None = None,
    decoded: bool = False,
) -> DataFrame:
    """Piece ids of every row of ``docs(doc_id, text)``: ``doc_id`` and ``ids``.

    ``merges`` tells a BPE model from a unigram model. With ``decoded``, the result is that of :func:`decode_ids`
    on these ids. Where it can, a task then encodes and decodes in one Python process instead of two.
    """
    spark = docs.sparkSession
    store = SnapshotStore(spark, "pieces", out_dir)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    joined = neighbours(model_path)
    words = store.write(encode_words(distinct_words(docs, joined), model_path, merges), "words")
    # the smallest count that at most broadcast_words words reach
    by_count = words.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toArrow()
    fits = np.cumsum(by_count["words"].to_numpy()) <= broadcast_words
    least = int(by_count["n"].to_numpy()[fits].min(initial=np.iinfo(np.int64).max))
    frequent = Dictionary(words.where(F.col("n") >= least).select("hash", "ids").toArrow())
    encode = encode_slices(spark.sparkContext.broadcast(frequent), joined)
    if decoded and fits.all():
        decode = _decoder(spark, model_path)
        return docs.mapInArrow(lambda batches: decode(b.select(["doc_id", "ids"]) for b in encode(batches)), DECODED)
    found = docs.mapInArrow(encode, "doc_id long, key long, ids array<int>, missing array<long>")
    if fits.all():
        return found.select("doc_id", "ids")
    found = store.write(found, "found")
    rare = words.where(F.col("n") < least).select("hash", "ids")
    joined = (
        found.select("key", F.explode("missing").alias("hash")).distinct().join(rare, "hash")
        .groupBy("key").agg(F.collect_list(F.struct("hash", "ids")).alias("found"))
    )
    gaps = found.where(F.size("missing") > 0).join(joined, "key").select("doc_id", "ids", "missing", "found")
    encoded = found.where(F.size("missing") == 0).select("doc_id", "ids").union(gaps.mapInArrow(_fill, "doc_id long, ids array<int>"))
    return decode_ids(encoded, model_path) if decoded else encoded


def _decoder(spark: SparkSession, model_path: str):
    """Add the texts that ids stand for."""
    rows = piece_table(spark, model_path).collect()
    parts = [bytes([int(r.piece[3:5], 16)]) if r.kind == "byte" else b"" if r.kind == "control" else r.piece.replace(SPACE, " ").encode() for r in rows]
    sizes = np.array([len(p) for p in parts])
    starts, flat = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(parts), np.uint8)

    def run(batches):
        for batch in _short(batches):
            ids, edges = batch["ids"].flatten().to_numpy(), np.concatenate([[0], np.cumsum(pc.list_value_length(batch["ids"]).fill_null(0).to_numpy())])
            n = sizes[ids]
            total = np.concatenate([[0], np.cumsum(n)])
            raw = flat[np.repeat(starts[ids] - total[:-1], n) + np.arange(total[-1])].tobytes()
            at = total[edges]
            texts = [raw[a + 1 : b].decode(errors="replace") for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "text"])

    return run


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """The texts of ``encoded(doc_id, ids)``: all columns, and ``text``."""
    return encoded.select("doc_id", "ids").mapInArrow(_decoder(encoded.sparkSession, model_path), DECODED)
