"""Test that store writes are atomic and never modify existing files."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import isnull, lit

from ledgerflow import Store, session
from ledgerflow.schemas import Table
from ledgerflow.sources import store as store_module
from tests.compare import collect_rows

NOTES = Table("notes", ["id"], id="bigint", text="string")


@pytest.fixture
def store(make_store):
    return make_store({NOTES: [dict(text="one"), dict(text="two")]})


def test_append_merge_and_replace(store, frame):
    store.append(NOTES, frame(NOTES, dict(id=3, text="three")))
    store.merge(NOTES, frame(NOTES, dict(id=3, text="x"), dict(id=None, text="x")))
    changes = frame(
        NOTES, dict(id=1), dict(id=3, text="III"), dict(id=None, text="none")
    )
    store.merge(NOTES, changes, remove=isnull("text"))
    assert collect_rows(store.read(NOTES)) == [(2, "two"), (3, "III"), (None, "none")]
    assert collect_rows(store.appended(NOTES)) == [(3, "three")]

    store.replace(NOTES, frame(NOTES, dict(id=9, text="nine")))
    assert collect_rows(Store.open(store.spark, store.path).read(NOTES)) == [
        (9, "nine")
    ]
    assert len(store.superseded(NOTES)) == 4


def test_deleted_key_can_be_appended_again(store, frame):
    store.merge(NOTES, frame(NOTES, dict(id=2)), remove=lit(True))
    store.append(NOTES, frame(NOTES, dict(id=2, text="again")))
    assert collect_rows(store.read(NOTES)) == [(1, "one"), (2, "again")]


def test_reads_have_snapshot_isolation(store, frame):
    snapshot = store.read(NOTES)
    store.replace(NOTES, frame(NOTES))
    assert snapshot.count() == 2
    assert store.read(NOTES).count() == 0


def test_uncommitted_write_is_ignored(store, frame):
    store.replace(NOTES, frame(NOTES, dict(id=7, text="half")))
    (marker,) = Path(store.path).glob("notes/*/_SUCCESS")
    marker.unlink()
    store.append(NOTES, frame(NOTES, dict(id=3, text="three")))
    assert collect_rows(store.read(NOTES), "id") == [(1,), (2,), (3,)]


def test_working_copy_is_isolated_from_source(store, frame):
    copy = store.working_copy()
    copy.merge(NOTES, frame(NOTES, dict(id=1, text="copy")))
    store.append(NOTES, frame(NOTES, dict(id=3, text="source")))
    assert collect_rows(copy.read(NOTES)) == [(1, "copy"), (2, "two")]
    assert collect_rows(store.read(NOTES)) == [(1, "one"), (2, "two"), (3, "source")]
    assert copy.path.startswith(store.spark.conf.get("spark.checkpoint.dir"))


def test_pending_merges_are_compacted_without_rewriting_table(
    store, frame, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PENDING_MERGES", 2)
    (base_path,) = store.paths(NOTES)
    for change in (
        dict(id=1, text="a"),
        dict(id=2),
        dict(id=1, text="b"),
        dict(id=3, text="c"),
    ):
        store.merge(NOTES, frame(NOTES, change), remove=isnull("text"))
    assert store.paths(NOTES)[0] == base_path and len(store.paths(NOTES)) == 3
    assert collect_rows(store.read(NOTES)) == [(1, "b"), (3, "c")]
    store.compact(NOTES)
    assert len(store.paths(NOTES)) == 1 and collect_rows(store.read(NOTES)) == [
        (1, "b"),
        (3, "c"),
    ]


def test_empty_writes_leave_no_directory(store, frame):
    assert store.append(NOTES, frame(NOTES)).isEmpty()
    assert store.merge(NOTES, frame(NOTES)).isEmpty()
    assert len(store.paths(NOTES)) == 1 and not list(Path(store.path).glob("notes/*"))


def test_max_id_reflects_all_appends_and_deletes(store, frame):
    store.append(NOTES, frame(NOTES, dict(id=9)))
    store.append(NOTES, frame(NOTES, dict(id=5)))
    assert store.highest(NOTES, "id") == 9
    store.merge(NOTES, frame(NOTES, dict(id=9)), remove=lit(True))
    assert store.highest(NOTES, "id") == 5


def test_unwritten_table_has_schema_but_missing_store_raises(
    make_store, spark, tmp_path
):
    assert make_store().read(NOTES).dtypes == [("id", "bigint"), ("text", "string")]
    with pytest.raises(FileNotFoundError):
        Store.open(spark, str(tmp_path / "mistyped"))


def test_defaults_do_not_override_explicit_settings(spark):
    session.set_defaults(
        spark, {"spark.sql.shuffle.partitions": "999", "ledgerflow.unset": "1"}
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("ledgerflow.unset") == "1"
    assert spark.conf.get("spark.sql.adaptive.skewJoin.skewedPartitionFactor") == "2"


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
