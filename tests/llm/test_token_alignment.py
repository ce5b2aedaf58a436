"""Token alignment against a plain comparison of byte ranges, on small texts that the test makes up."""

import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from relkit.llm.jobs import tokenizer
from relkit.llm.token_alignment import align_tokens, byte_level_entries, piece_entries

TEXTS = [
    "The tokenizer cuts words unlike others. ", "Zürich: Überraschung, größer!", "机器学习 的 数据", "x" * 300, "a\n\n\tb  c   d", " ", "  lead",
    "<|endoftext|> is </s> text <0x41>", "under▁score", "", None, "naïve café 😀😀 end", "The tokenizer cuts words unlike others. ", "0123456789 3.14159",
]


def by_ranges(texts):
    """Tokens as byte ranges; each pair of overlapping ranges is a link."""
    bpe = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    bpe.encode_special_tokens = True
    model = SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    spelled = byte_level_entries(tokenizer("byte_bpe_50k.json")), piece_entries(model)
    found = []
    for text in texts:
        ids = ([], []) if not text else (bpe.encode(" " + text, add_special_tokens=False).ids, model.encode(text))
        if any(b"".join(e[i] for i in x) != (" " + text).encode() for e, x in zip(spelled, ids) if text):
            ids = [], []
        ranges = []
        for entries, side in zip(spelled, ids):
            at, out = 0, []
            for i in side:
                out.append((at, at + len(entries[i]), i))
                at = out[-1][1]
            ranges.append(out)
        links = [(a[2], b[2]) for a in ranges[0] for b in ranges[1] if a[0] < b[1] and b[0] < a[1]]
        ends = sorted({a[1] for a in ranges[0]} & {b[1] for b in ranges[1]})
        groups = [
            "|".join(",".join(str(i) for _, e, i in side if start < e <= end) for side in ranges)
            for start, end in zip([0, *ends], ends)
        ]
        found.append((ids, links, groups))
    count = Counter(pair for _, links, _ in found for pair in links)
    best = Counter()
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    return [
        (len(ids[0]), len(ids[1]), len(groups), len(links), sum(count[p] == best[p[1]] for p in links), sum(count[p] for p in links), ";".join(groups))
        for ids, links, groups in found
    ]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
@pytest.mark.parametrize("frequent", [0, 20, 250_000])
def test_links_and_counts_equal_a_comparison_of_ranges(spark, monkeypatch, frequent):
    monkeypatch.setattr("relkit.llm.token_alignment.FREQUENT_PAIRS", frequent)
    rows = [(i, text, "en") for i, text in enumerate(TEXTS)] + [(None, TEXTS[0], "en"), (1, TEXTS[1], "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a string").repartition(3)
    paths = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    got = sorted((tuple(r) for r in align_tokens(docs, *paths).collect()), key=str)
    want = sorted(((i, *x) for (i, _, _), x in zip(rows, by_ranges([r[1] for r in rows]))), key=str)
    assert got == want
    assert sum(x[1] == 0 for x in want) == 3
    assert align_tokens(docs.limit(0), *paths).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_stored_ids_take_two_bytes_each(spark, tmp_path):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    align_tokens(docs, tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"), str(tmp_path))
    stored = spark.read.parquet(f"{tmp_path}/token_alignment/*/encoded")
    size, ids = stored.selectExpr("sum(length(a))", "sum(aggregate(n_a, 0, (x, y) -> x + y))").first()
    assert size == 2 * ids > 0
