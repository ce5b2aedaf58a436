"""Operators on words against brute-force versions, over small made-up texts."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from relkit.llm.decontamination import contamination, find_passages
from relkit.llm.license_scan import TEMPLATES, Template, scan_licenses
from relkit.llm.sketch_join import near_duplicate_groups

SCHEMA = "doc_id long, text string, n_words string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def alnum_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def shingles(text, size=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def near_copies(seed):
    """Made-up texts: groups of edited copies, a shared passage, and odd rows."""
    rnd = random.Random(seed)
    make = lambda n: [f"w{rnd.randrange(4000)}" for _ in range(n)]
    passage, texts = make(60), []
    for _ in range(12):
        base = make(rnd.choice([3, 6, 9, 20, 60, 150]))
        for _ in range(rnd.randrange(1, 14)):
            copy = list(base)
            for _ in range(rnd.randrange(0, 1 + len(base) // 12)):
                copy[rnd.randrange(len(copy))] = "edit" + str(rnd.randrange(99))
            texts.append(" ".join(copy))
    texts += [" ".join(make(rnd.randrange(10, 60)) + passage + make(rnd.randrange(30))) for _ in range(40)]
    return [(i, t) for i, t in enumerate(texts)] + [(900, None), (901, ""), (902, " \t"), (903, "One"), (904, "one"), (905, "x" * 50_000)]


@pytest.mark.parametrize("seed, side", [(1, 1_000_000), (2, 100)])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, seed, side):
    monkeypatch.setattr("relkit.llm.sketch_join.SIDE_SHINGLES", side)
    rows = near_copies(seed)
    sets = {i: shingles(t) for i, t in rows}
    head, links = {i: i for i in sets}, Counter()

    def find(i):
        while head[i] != i:
            i = head[i]
        return i

    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                head[b] = a
                links.update((i, j))
    got = near_duplicate_groups(spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in got} == {i: (len(s), find(i), links[i]) for i, s in sets.items()}


def test_near_duplicates_of_nothing(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    odd = [(None, "a b c", ""), (5, "a b c", ""), (5, "a b c", "")]
    assert [r.component_id for r in near_duplicate_groups(spark.createDataFrame(odd, SCHEMA)).collect()] == [5, 5, 5]


def contaminated(docs, items, window=13):
    windows = defaultdict(set)
    for name, text in items:
        words = alnum_words(text)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[i : i + size])].add(name)
    out = Counter()
    for i, text in docs:
        words, hit, names = alnum_words(text), set(), set()
        for size in {len(w) for w in windows}:
            for a in range(len(words) - size + 1):
                if found := windows.get(tuple(words[a : a + size])):
                    names |= found
                    hit |= set(range(a, a + size))
        digest = hashlib.sha256(",".join(sorted(str(n) for n in names if n is not None)).encode()).hexdigest()
        out[i, len(words), len(hit), len(names), digest, bool(hit) and 20 * len(hit) >= len(words)] += 1
    return out


@pytest.mark.parametrize("block", [16_000_000, 40])
def test_passages_equal_window_search(spark, monkeypatch, block):
    monkeypatch.setattr("relkit.llm.decontamination.BLOCK_BYTES", block)
    rnd = random.Random(3)
    make = lambda n: " ".join(rnd.choice("a b c d Efg é".split()) for _ in range(n))
    items = [(i, make(rnd.choice([2, 5, 13, 14, 30]))) for i in range(12)] + [(20, None), (21, "..."), (1, "a b c"), (None, "no id here")]
    docs = [(i, make(20) + ", " + rnd.choice(items[:12])[1] + " " + make(200)) for i in range(40)] + [(90, None), (91, ""), (92, "A b")]
    docs += [(None, "no id here"), (None, "clean"), (0, "x no id here a b c"), (0, "clean")]
    got = contamination(find_passages(
        spark.createDataFrame([(*d, "clash") for d in docs], SCHEMA), spark.createDataFrame(items, "item_id int, text string")
    )).collect()
    assert Counter(map(tuple, got)) == contaminated(docs, items)


def test_matches_have_full_length_and_place(spark):
    text = "x1 x2 a b c d e f g h i j k l m n o p x3"
    docs, items = spark.createDataFrame([(1, text)], "doc_id long, text string"), spark.createDataFrame([("q", "z a b c d e f g h i j k l m n o p")], "item_id string, text string")
    match = find_passages(docs, items).first().matches
    assert [tuple(m) for m in match] == [("q", 1, 2, 16)]
    none = contamination(find_passages(docs, items.limit(0))).first()
    assert (none.n_hit, none.contaminated) == (0, False)


def test_license_names_equal_phrase_search(spark):
    phrases = {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}
    rnd = random.Random(4)
    pool = "mit license general public apache x the licensed under version 2 0".split()
    docs = [(i, " ".join(rnd.choice(pool) for _ in range(rnd.randrange(200)))) for i in range(200)]
    docs += [(900, None), (901, "MIT\nLicense"), (902, "mit"), (903, "x " * 9_000 + "Apache License")]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame([(*d, "clash") for d in docs], SCHEMA)).collect()}
    assert len(got) == len(docs)
    for i, text in docs:
        words = alnum_words(text)
        places = {(a, k) for k, p in phrases.items() for a in range(len(words)) if words[a : a + len(p)] == p}
        assert got[i].n_words == len(words)
        assert {(m.word, m.label) for m in got[i].matches if m.phrase} == places


def test_containment_equals_comparing_every_block(spark):
    rnd = random.Random(6)
    word = lambda: f"w{int(rnd.paretovariate(0.6)) % 300}"
    templates = [Template(f"t{n}", " ".join(word() for _ in range(n)), share) for n, share in ((1, 1.0), (6, 0.6), (32, 0.7), (33, 0.8), (150, 0.75))]
    docs = [(i, " ".join(word() for _ in range(rnd.randrange(400)))) for i in range(60)]
    for i in range(60, 120):  # templates with some words changed, between others
        kept = [w if rnd.random() < 0.85 else "changed" for w in rnd.choice(templates).text.split()]
        docs.append((i, " ".join([word() for _ in range(rnd.randrange(90))] + kept + [word() for _ in range(9)])))
    docs += [(900, None), (901, "")]
    expected = set()
    for i, text in docs:
        words = alnum_words(text)
        for t in templates:
            wanted, step = set(t.text.split()), 32
            while step < len(t.text.split()):
                step *= 2
            for at in range(-step, len(words), step):
                share = len(wanted & set(words[max(0, at) : at + 2 * step])) / len(wanted)
                if share >= t.share - 1e-9:
                    expected.add((i, t.label, max(0, at), round(share, 9)))
    rows = scan_licenses(spark.createDataFrame([(*d, "clash") for d in docs], SCHEMA), templates).collect()
    assert {(r.doc_id, m.label, m.word, round(m.containment, 9)) for r in rows for m in r.matches} == expected
    assert len({label for _, label, _, _ in expected}) == len(templates)


def test_a_whole_license_text_is_found(spark):
    text = next(t.text for t in TEMPLATES if t.label == "isc-text").replace("AUTHOR", "OWNER")
    docs = spark.createDataFrame([(1, "x " * 500 + text), (2, text[:300])], "doc_id long, text string")
    found = {r.doc_id: {m.label for m in r.matches} for r in scan_licenses(docs).collect()}
    assert found == {1: {"isc-text"}, 2: set()}


def test_license_notices(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this program and associated documentation files"
    docs = spark.createDataFrame([(1, "x " * 100 + notice), (2, notice[:60])], "doc_id long, text string")
    first, second = (r.matches for r in scan_licenses(docs).orderBy("doc_id").collect())
    assert {m.label for m in first} == {"mit-notice"} and 0.8 <= first[0].containment < 1 and not second
