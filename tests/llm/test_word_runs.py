"""Runs of words against a search through all periods, on small texts that the tests make up."""

import random

import numpy as np
from pyspark.sql import functions as F

from relkit.llm.jobs import periodic_words
from relkit.llm.word_runs import find_runs, lyndon_lengths


def every_run(words, periods, least):
    """Try each period at each place; a stretch counts with its smallest period."""
    found, n = [], len(words)
    for q in range(1, n // periods + 1):
        at = 0
        while at + q < n:
            end = at
            while end + q < n and words[end] == words[end + q]:
                end += 1
            length = end + q - at
            smaller = any(words[at : at + length - d] == words[at + d : at + length] for d in range(1, q))
            if end > at and length >= max(least, periods * q) and not smaller:
                found.append((at, length, q))
            at = end + 1
    return sorted(found)


def collapsed(words, runs):
    gone = {i for start, length, p in runs for i in range(start + p, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_texts(count):
    rng = random.Random(5)
    for _ in range(count):
        alphabet = ["a", "b", "A", "é", "中", "x,"][: rng.choice([1, 2, 3, 6])]
        draw = lambda n: [rng.choice(alphabet) for _ in range(n)]
        yield draw(rng.randint(0, 9)) + (draw(rng.randint(1, 9)) * 12)[: rng.randint(0, 70)] + draw(rng.randint(0, 9))


def test_lyndon_lengths_equal_their_definition():
    for words in made_texts(300):
        if words:
            ids = np.unique(words, return_inverse=True)[1]
            suffixes = [ids[i:].tolist() for i in range(len(ids))]
            smaller = [next((j for j in range(i + 1, len(ids)) if suffixes[j] < suffixes[i]), len(ids)) - i for i in range(len(ids))]
            assert lyndon_lengths(ids).tolist() == smaller


def test_runs_equal_a_search_through_all_periods(spark):
    texts = list(made_texts(400))
    rows = [(i, "\t ".join(words)) for i, words in enumerate(texts)]
    for periods, least in ((4, 6), (3, 2)):
        got = {r.doc_id: r for r in find_runs(spark.createDataFrame(rows, "doc_id long, text string"), periods, least).collect()}
        assert len(got) == len(texts)
        for i, words in enumerate(texts):
            runs = every_run(words, periods, least)
            assert [tuple(r) for r in got[i].runs] == runs
            assert (got[i].n_words, got[i].collapsed) == (len(words), collapsed(words, runs))


def test_odd_rows_and_long_texts(spark):
    long = " ".join(f"w{i % 700}" for i in range(60_000))
    rows = [(None, "a a a a a a", 1), (1, None, 2), (1, "", 3), (2, " \n", 4), (3, long, 5), (3, long, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], len(r.collapsed.split())) for r in find_runs(docs).collect()), key=str)
    runs = [(0, 60_000, 700)]
    assert got == [(1, 0, [], 0), (1, 0, [], 0), (2, 0, [], 0), (3, 60_000, runs, 700), (3, 60_000, runs, 700), (None, 6, [(0, 6, 1)], 1)]
    assert find_runs(docs.limit(0)).count() == 0


def test_longest_run_and_digests(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b b b b b b"), (2, "a b c")], "doc_id long, text string")
    one, two = periodic_words(docs).orderBy("doc_id").collect()
    assert one[1:6] == (2, 0, 6, 1, 6000) and two[1:6] == (0, None, None, None, None)
    digests = spark.range(1).select(F.sha2(F.lit("0,6,1\n6,6,1\n"), 256), F.sha2(F.lit("a b"), 256), F.sha2(F.lit(""), 256), F.sha2(F.lit("a b c"), 256)).first()
    assert (*one[6:], *two[6:]) == tuple(digests)
