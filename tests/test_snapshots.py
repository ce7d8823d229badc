"""Tests for atomic multi-output commits: what readers see before, during and after a crash."""

from pathlib import Path

import pytest

from tests.comparison import assert_same_rows, collect_rows
from touchline import filesystem
from touchline.errors import ConcurrentCommitError, MissingOutputError
from touchline.operators.model import TreeSettings
from touchline.plans import modelling
from touchline.sources import snapshots
from touchline.sources.published import load_model, read_training
from touchline.sources.snapshots import (
    Draft,
    TableLayout,
    Snapshot,
    commit,
    get_current_snapshot,
    list_expired_folders,
    roll_back,
)

PARTITIONED_LAYOUT = TableLayout(partition_by=["part"])


class SimulatedCrash(BaseException):
    """Simulates process termination. Extends BaseException so that no cleanup handler runs."""


def make_df(spark, value: str, *partitions: str):
    partition_literals = ", ".join(f'"{partition}"' for partition in partitions or "a")
    return spark.sql(
        f"SELECT explode(array({partition_literals})) AS part, '{value}' AS value"
    )


def values(snapshot: Snapshot) -> dict[str, list]:
    return {
        name: sorted(collect_rows(snapshot.read(name))) for name in snapshot.outputs
    }


def write_table_and_list(spark, root, value: str) -> None:
    with commit(spark, root) as draft:
        draft.replace("table", make_df(spark, value), PARTITIONED_LAYOUT)
        with commit(spark, f"{root}/") as nested_draft:
            nested_draft.replace("list", make_df(spark, value), TableLayout("csv"))
        assert collect_rows(get_current_snapshot(spark, root).read("list")) == [
            ("a", value)
        ]


def test_crash_at_any_step_preserves_last_committed_snapshot(
    spark, tmp_path, monkeypatch
):
    write_table_and_list(spark, tmp_path, "old")
    original_write = Draft._write

    def make_crash_patch(last_output: str):
        def write_then_crash(draft, name, *args):
            versions = original_write(draft, name, *args)
            if name == last_output:
                raise SimulatedCrash
            return versions

        return Draft, "_write", write_then_crash

    def write_truncated_marker(_, path, text):
        Path(path.removeprefix("file:")).write_text(text[: len(text) // 2])
        raise SimulatedCrash

    for patch_args in (
        make_crash_patch("table"),
        make_crash_patch("list"),
        (filesystem, "write_marker", write_truncated_marker),
    ):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(*patch_args)
            write_table_and_list(spark, tmp_path, "lost")
        assert values(get_current_snapshot(spark, tmp_path)) == dict.fromkeys(
            ("table", "list"), [("a", "old")]
        )
    assert list_expired_folders(spark, tmp_path, keep=1) == []

    write_table_and_list(spark, tmp_path, "new")
    assert values(get_current_snapshot(spark, tmp_path)) == dict.fromkeys(
        ("table", "list"), [("a", "new")]
    )
    assert [len(list_expired_folders(spark, tmp_path, keep)) for keep in (2, 1)] == [
        5,
        7,
    ]


def test_failed_or_conflicting_commit_cleans_up_written_files(spark, tmp_path):
    with pytest.raises(ZeroDivisionError), commit(spark, tmp_path) as draft:
        draft.replace("table", make_df(spark, "failed"))
        raise ZeroDivisionError
    with pytest.raises(ConcurrentCommitError), commit(spark, tmp_path) as draft:
        draft.replace("table", make_df(spark, "second"))
        concurrent_draft = Draft.load(spark, tmp_path)
        concurrent_draft.replace("table", make_df(spark, "first"))
        concurrent_draft._publish()
    assert values(get_current_snapshot(spark, tmp_path)) == {"table": [("a", "first")]}
    assert len(list((tmp_path / "table").iterdir())) == 1


def test_concurrent_commits_to_different_outputs_both_succeed(spark, tmp_path):
    write_table_and_list(spark, tmp_path, "old")
    with commit(spark, tmp_path) as draft:
        draft.replace("table", make_df(spark, "slow"), PARTITIONED_LAYOUT)
        concurrent_draft = Draft.load(spark, tmp_path)
        concurrent_draft.replace("list", make_df(spark, "fast"))
        concurrent_draft._publish()
        assert [
            Path(folder).parent.name
            for folder in list_expired_folders(spark, tmp_path, keep=1)
        ] == ["list"]
    latest_snapshot = get_current_snapshot(spark, tmp_path)
    assert latest_snapshot.number == 3 and values(latest_snapshot) == {
        "table": [("a", "slow")],
        "list": [("a", "fast")],
    }


def test_rollback_is_metadata_only_and_reversible(spark, tmp_path, monkeypatch):
    write_table_and_list(spark, tmp_path, "good")
    write_table_and_list(spark, tmp_path, "bad")
    data_files = set(tmp_path.rglob("part-*"))
    roll_back(spark, tmp_path, 1, "table")
    assert values(get_current_snapshot(spark, tmp_path)) == {
        "table": [("a", "good")],
        "list": [("a", "bad")],
    }
    assert not any(
        "table/snapshot_id=000001" in folder
        for folder in list_expired_folders(spark, tmp_path, keep=1)
    )
    for snapshot_id in (0, 2):
        roll_back(spark, tmp_path, snapshot_id)
        assert (
            get_current_snapshot(spark, tmp_path).outputs
            == Snapshot.load(spark, tmp_path, snapshot_id).outputs
        )
    assert set(tmp_path.rglob("part-*")) == data_files

    with pytest.raises(MissingOutputError, match="there is no model"):
        roll_back(spark, tmp_path, 1, "model")
    monkeypatch.setattr(filesystem, "exists", lambda *_: False)
    with pytest.raises(MissingOutputError, match="are gone"):
        roll_back(spark, tmp_path, 1)
    assert get_current_snapshot(spark, tmp_path).number == 5


@pytest.mark.parametrize(
    "layout",
    [PARTITIONED_LAYOUT, TableLayout("parquet", ["part"], "value", 2)],
    ids=["plain", "bucketed"],
)
def test_partition_overwrite_preserves_other_partitions_and_older_snapshots(
    spark, tmp_path, layout
):
    root = tmp_path / "with space"
    special_partition = "it's 07/a=b: *"
    with commit(spark, root) as draft:
        draft.replace("table", make_df(spark, "old", "007", special_partition), layout)
        draft.replace("empty", make_df(spark, "none").limit(0), layout)
    pre_overwrite_df = get_current_snapshot(spark, root).read("table")
    with commit(spark, root) as draft:
        draft.replace_partitions(
            "table",
            make_df(spark, "new", special_partition, "c").selectExpr("*", "1 AS added"),
            PARTITIONED_LAYOUT,
        )
        with pytest.raises(ValueError, match="replaced whole"):
            draft.replace_partitions(
                "table", spark.sql("SELECT 'c' AS part, 1 AS value"), PARTITIONED_LAYOUT
            )

    expected = {
        "table": [("007", "old", None), ("c", "new", 1), (special_partition, "new", 1)],
        "empty": [],
    }
    assert values(get_current_snapshot(spark, root)) == expected
    for old_df in (pre_overwrite_df, Snapshot.load(spark, root, 1).read("table")):
        assert_same_rows(
            collect_rows(old_df), [("007", "old"), (special_partition, "old")]
        )


def test_failed_retrain_preserves_previous_table_and_model(
    spark, messy_dir, small_dir, tmp_path, monkeypatch
):
    modelling.full_retrain(
        spark, messy_dir, tmp_path, TreeSettings(trees=1, max_depth=1)
    )
    initial_snapshot = snapshots.get_current_snapshot(spark, tmp_path)
    expected_outputs = {
        "training",
        "summaries/skipped_gameweeks",
        "model",
        "model_errors",
        "feature_importances",
    }
    assert (
        initial_snapshot.number == 1
        and set(initial_snapshot.outputs) == expected_outputs
    )

    def simulate_crash(*_):
        raise SimulatedCrash

    monkeypatch.setattr(modelling, "load_model", simulate_crash)
    with pytest.raises(SimulatedCrash):
        modelling.full_retrain(
            spark, small_dir, tmp_path, TreeSettings(trees=2, max_depth=1)
        )
    assert len(list((tmp_path / "model").iterdir())) == 2
    assert (
        read_training(spark, f"{tmp_path}/training").count()
        == initial_snapshot.read("training").count()
    )
    assert load_model(spark, f"{tmp_path}/model").stages[-1].getNumTrees == 1
