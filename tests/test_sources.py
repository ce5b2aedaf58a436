"""Snapshots never overwrite, tables are declared once, and both table layouts stream."""

import os
import shutil

import pytest

from relkit.sources.reader import read_stream, read_table
from relkit.sources.snapshots import SnapshotStore
from relkit.sources.tables import create_table


def test_snapshots_take_new_folders_and_never_overwrite(spark, tmp_path):
    df = spark.range(3).toDF("n")
    a = SnapshotStore(spark, "job", str(tmp_path))
    b = SnapshotStore(spark, "job", str(tmp_path))
    assert a.path != b.path
    assert sorted(r.n for r in a.write(df, "t").collect()) == [0, 1, 2]
    with pytest.raises(Exception):
        a.write(df, "t")
    assert a.read("t").count() == 3


def test_create_table_refuses_an_existing_path_when_asked(spark, tmp_path):
    path = str(tmp_path / "t")
    create_table(spark, path, "k string")
    with pytest.raises(Exception):
        create_table(spark, path, "k string", if_not_exists=False)


def test_declared_schema_is_applied(spark, data_dir):
    df = read_table(spark, os.path.join(data_dir, "sf0.001"), "table_spj")
    assert [f.dataType.simpleString() for f in df.schema.fields][-1] == "timestamp_ntz"


@pytest.mark.parametrize("layout", ["file", "folder"])
def test_stream_reader_handles_files_and_folders(spark, data_dir, tmp_path, layout):
    src = os.path.join(data_dir, "sf0.001", "table_s.parquet")
    base = tmp_path / "tables"
    base.mkdir()
    if layout == "file":
        shutil.copy(src, base / "table_s.parquet")
    else:
        (base / "table_s.parquet").mkdir()
        shutil.copy(src, base / "table_s.parquet" / "part-0.parquet")
    stream = read_stream(spark, str(base), "table_s")
    assert stream.isStreaming
    out = str(tmp_path / "out")
    q = (
        stream.writeStream.format("parquet").option("path", out)
        .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    assert spark.read.parquet(out).count() == spark.read.parquet(src).count()


def test_drop_removes_only_what_the_store_wrote(spark, tmp_path):
    store = SnapshotStore(spark, "job", str(tmp_path))
    other = SnapshotStore(spark, "job", str(tmp_path))
    for s in (store, other):
        s.write(spark.range(3), "numbers")
    store.write(spark.range(2), "more")
    assert not store.drop("unknown") and not other.drop("more")
    for name in ("../numbers", "", "/etc", "a/../../b"):
        with pytest.raises(ValueError):
            store.drop(name)
    assert store.drop("numbers") and not store.drop("numbers")
    assert not os.path.exists(store.location("numbers")) and other.read("numbers").count() == 3
    store.write(spark.range(5), "numbers")
    store.drop_all(keep=("numbers",))
    assert not os.path.exists(store.location("more")) and store.read("numbers").count() == 5
