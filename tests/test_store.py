"""Tests that stores publish atomically and scratch tables are written to the shared directory."""

from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from scorewright import Store, load_tables, schema, workspace
from scorewright.plans.exchange import snapshot_round_trip
from scorewright.sources.store import MissingTableError, publish_table
from tests.support import arrow_rows, assert_same_rows, sql_rows, collect_tuples


def test_snapshot_round_trip_preserves_all_tables(spark, awkward_dir, tmp_path):
    snapshot_round_trip(spark, awkward_dir, str(tmp_path))
    other_tz_session = spark.newSession()
    other_tz_session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    snapshot = load_tables(other_tz_session, str(tmp_path))
    for table in schema.STORED_TABLES:
        rows = arrow_rows(snapshot.table(table.name).toArrow())
        assert_same_rows(rows, sql_rows(awkward_dir, f"FROM {table.name}"))


def test_load_tables_raises_on_missing_required_table(spark, awkward_dir, tmp_path):
    Store(spark, str(tmp_path)).save(
        {"prompts": load_tables(spark, awkward_dir).prompts}
    )
    assert load_tables(spark, str(tmp_path)).prompts.count() > 0
    for data_dir in (tmp_path, tmp_path / "nothing"):
        with pytest.raises(MissingTableError, match="llm_models"):
            load_tables(spark, str(data_dir), require=schema.STORED_TABLES)


def test_failed_write_publishes_no_tables(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.save({"a": spark.range(1), "b": spark.range(2)})
    with pytest.raises(Exception, match="disk on fire"):
        failing_df = spark.sql("SELECT int(raise_error('disk on fire')) AS id")
        store.save({"a": spark.range(5), "b": failing_df})
    reopened_store = Store(spark, str(tmp_path))
    assert (reopened_store.table("a").count(), reopened_store.table("b").count()) == (
        1,
        2,
    )


def test_concurrent_writer_cannot_overwrite_published_version(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    first_writer.publish(notes={"by": "first"})
    with pytest.raises(FileExistsError):
        second_writer.publish(notes={"by": "second"})
    assert Store(spark, str(tmp_path)).notes == {"by": "first"}


def test_store_opens_latest_version_and_supports_time_travel(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for version in range(1, 12):
        store.publish(notes={"count": version})
        assert Store(spark, str(tmp_path)).version == version
    assert Store(spark, str(tmp_path), version=3).notes == {"count": 3}


@pytest.mark.parametrize("name", ["with space", "naïve", "100%"])
def test_copied_store_reads_from_new_location(spark, tmp_path, name):
    store = Store(spark, str(tmp_path / "original"))
    store.publish(append={"t": store.write("t", spark.range(2))})
    snapshot = store.dataset()
    store.publish(append={"t": store.write("t", spark.range(2, 3))})
    assert snapshot.table("t").count() == 2
    shutil.copytree(tmp_path / "original", tmp_path / name)
    copied_df = Store(spark, str(tmp_path / name)).table("t")
    assert sorted(collect_tuples(copied_df)) == [(0,), (1,), (2,)]
    assert not any("original" in path for path in copied_df.inputFiles())


def test_publish_table_replaces_existing_table(spark, tmp_path):
    publish_table(spark, str(tmp_path), "t", lambda: spark.range(5))
    assert publish_table(spark, str(tmp_path), "t", lambda: spark.range(2)).count() == 2


def test_scratch_space_cleans_up_only_its_own_tables(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_file = get_first_input_file(workspace.materialize(spark.range(3)))
    with workspace.scratch_space(spark):
        (scratch_df,) = workspace.run_concurrently(
            spark, workspace.materialize, [spark.range(3)]
        )
        scratch_file = get_first_input_file(scratch_df)
        assert scratch_file.is_relative_to(
            urlparse(workspace.get_shared_folder(spark)).path
        )
    assert outer_file.exists() and not scratch_file.exists()


def test_shared_folder_never_falls_back_to_local_disk_on_cluster():
    def make_fake_session(master, conf):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    checkpoint_conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    assert (
        workspace.get_shared_folder(make_fake_session("yarn", checkpoint_conf))
        == "hdfs:///shared"
    )
    assert workspace.get_shared_folder(make_fake_session("local[2]", {})).startswith(
        "file:/"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_fake_session("yarn", {}))


def test_tables_outside_scratch_space_are_marked_delete_on_exit(spark):
    table_dir = Path(
        urlparse(workspace.materialize(spark.range(3)).inputFiles()[0]).path
    ).parent
    parent_path = spark._jvm.org.apache.hadoop.fs.Path(f"file:{table_dir.parent}")
    fs = parent_path.getFileSystem(spark._jsc.hadoopConfiguration())
    assert fs.cancelDeleteOnExit(parent_path) and fs.deleteOnExit(parent_path)


def test_view_is_not_materialized_reflects_appends_and_can_be_replaced(spark, tmp_path):
    def read_total_view():
        return collect_tuples(
            load_tables(spark.newSession(), str(tmp_path)).table("total")
        )

    store = Store(spark, str(tmp_path))
    store.save({"t": spark.range(4)})
    store.publish(views={"total": "SELECT sum(id) FROM {t}"})
    store.publish(append={"t": store.write("t", spark.range(10, 11))})
    assert read_total_view() == [(16,)] and not (tmp_path / "total").exists()
    store.publish(views={"total": "SELECT count(*) FROM {t}"})
    assert read_total_view() == [(5,)]
