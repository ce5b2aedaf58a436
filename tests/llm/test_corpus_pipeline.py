"""Stages of the corpus pipeline on rows with null and repeated ids."""

from collections import Counter

from corpus_pipeline import STAGES, drop_contaminated, drop_exact_copies, drop_low_quality, drop_near_duplicates, run
from relkit.sources.snapshots import stores_made


def test_stages_decide_row_by_row(spark, tmp_path):
    passage = " ".join(f"w{i}" for i in range(20))
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = [(None, "a b c"), (None, "a b c"), (None, "d e f"), (7, "a b c"), (1, "x y"), (1, "x y"), (1, "other"), (None, passage), (1, passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")

    def left(stage):
        return Counter(tuple(r) for r in stage(spark, docs, str(tmp_path)).collect())

    single = Counter([(7, "a b c"), (None, "d e f"), (1, "x y"), (1, "other"), (1, passage)])
    assert left(drop_exact_copies) == single
    assert left(drop_near_duplicates) == single
    assert left(drop_contaminated) == Counter(rows[:-2])
    # without labels nothing speaks against a text
    assert left(drop_low_quality) == Counter(rows)


def test_run_keeps_one_of_each_and_only_its_result(spark, sf001):
    with stores_made() as stores:
        got = run(spark, sf001)
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    kept = {r.doc_id: r.text for r in got.select("doc_id", "text").collect()}
    assert 0 < len(kept) < len(docs) and all(docs[i] == text for i, text in kept.items())
    assert len({" ".join((text or "").split()) for text in kept.values()}) == len(kept)
    assert [list(s.written) for s in stores if s.written] == [[STAGES[-1][0]]]


def test_run_on_empty_tables(spark, sf001, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{sf001}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert run(spark, str(tmp_path)).count() == 0
