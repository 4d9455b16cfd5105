from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from eventstate import ConstraintError, setup_store
from eventstate.model import EVENT_TYPES, LEDGER, PARAMETERS, QUEUE, STORED_STATE
from eventstate.plans import refresh
from eventstate.sources.files import Folder
from eventstate.sources.scratch import CHECKPOINT_SETTING, Staged, scratch_root
from tests import brute_force
from tests.comparing import assert_rows, column_values
from tests.samples import RULE_EVENTS, RULE_STATES, TYPE_ROWS, make_df, history


def keys(spark, *entity_ids):
    return make_df(spark, zip(entity_ids), QUEUE)


def test_create_once_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    assert [folder.create_once("name", text) for text in ("first", "second")] == [
        True,
        False,
    ]
    assert (folder.names(), folder.read_text("name")) == (["name"], "first")


def test_catalog_views_reflect_updates_and_reset(spark, tmp_path):
    root = str(tmp_path / "odd [name] 100%25, it's {fine}")
    store = setup_store(spark, root, catalog_name="yard")
    with store.run("load") as run:
        run.append(LEDGER, make_df(spark, RULE_EVENTS[:30]))
    refresh.refresh_full(store)
    refresh.append_and_merge(store, make_df(spark, RULE_EVENTS[30:]))
    refresh.append_and_merge(store, make_df(spark, history(50, "A1@1")))
    expected = RULE_STATES + brute_force.expected_states(history(50, "A1@1"))
    assert_rows(spark.table("yard_derived.latest_state"), expected)
    assert_rows(
        spark.table("yard_derived.stored_state"), [row for row in expected if row[3]]
    )

    setup_store(spark, root)
    assert spark.table("yard_derived.latest_state").count() == 0
    assert spark.table("yard_raw.event_ledger").schema == LEDGER.schema
    assert column_values(spark.table("yard_raw.event_types"), "event_type_id") == [
        1,
        2,
        3,
        4,
    ]
    assert_rows(
        store.read(PARAMETERS), [("last_load_date", "1900-01-01 00:00:00.0000000")]
    )


def test_event_types_must_have_unique_ids(spark, tmp_path):
    with pytest.raises(ConstraintError):
        setup_store(
            spark, str(tmp_path), make_df(spark, TYPE_ROWS + TYPE_ROWS[:1], EVENT_TYPES)
        )


def test_staged_files_are_written_to_scratch_root_and_deleted_on_exit(spark):
    with Staged(spark.range(5).coalesce(1)) as staged:
        path = Path(staged.rows.inputFiles()[0].removeprefix("file://"))
        assert staged.size == 5
        assert path.is_relative_to(urlsplit(scratch_root(spark)).path)
    assert not path.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    def make_stub_session(conf):
        return SimpleNamespace(
            conf=conf, sparkContext=SimpleNamespace(getCheckpointDir=str)
        )

    cluster_conf = {"spark.master": "yarn", CHECKPOINT_SETTING: "hdfs:///shared/"}
    assert scratch_root(make_stub_session(cluster_conf)) == "hdfs:///shared/eventstate"
    assert Path(
        scratch_root(make_stub_session({"spark.master": "local[2]"}))
    ).parent.is_dir()
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        scratch_root(make_stub_session({"spark.master": "yarn"}))


@pytest.mark.parametrize("size", [0, 1, 20])
def test_split_by_writes_each_value_to_separate_files(spark, size):
    df = spark.range(size, numPartitions=2).selectExpr("id", "id % 3 = 0 AS is_rare")
    with Staged(df, split_by="is_rare") as staged:
        assert staged.size == size
        assert_rows(staged.rows, df)
        file_flag_pairs = set(
            staged.rows.select(F.input_file_name(), "is_rare").collect()
        )
        assert len(dict(file_flag_pairs)) == len(file_flag_pairs)
