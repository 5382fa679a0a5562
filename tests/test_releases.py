"""Test that publishing is atomic and that upserts to stored tables follow dict semantics."""

import random
from pathlib import Path

import pytest

from latelane.sources import releases
from latelane.sources.releases import (
    ReleaseNotFoundError,
    PublishConflictError,
    create_draft_from_live,
    create_draft,
    get_live_release,
    publish_tables,
)
from tests.support import assert_rows, make_df


def pairs(spark, rows):
    return make_df(spark, rows, "key string, value bigint")


def test_draft_is_not_visible_until_published(spark, tmp_path):
    output = str(tmp_path)
    draft = create_draft(spark, output)
    draft.replace("first", spark.range(1))
    with pytest.raises(ReleaseNotFoundError):
        get_live_release(spark, output)
    draft.publish()

    unpublished_draft = create_draft_from_live(spark, output)
    unpublished_draft.append("first", spark.range(5))
    unpublished_draft.replace("second", spark.range(5))
    assert list(get_live_release(spark, output).tables) == ["first"]
    assert get_live_release(spark, output)["first"].count() == 1


def test_readers_have_snapshot_isolation(spark, tmp_path):
    previous = publish_tables(
        spark, str(tmp_path), numbers=spark.range(1), dropped=spark.range(1)
    )
    latest = publish_tables(spark, str(tmp_path), numbers=spark.range(2))
    assert (
        previous["numbers"].count(),
        get_live_release(spark, str(tmp_path))["numbers"].count(),
    ) == (1, 2)
    assert "dropped" not in latest
    assert sorted(map(Path, previous.runs_in_use() + latest.runs_in_use())) == sorted(
        (tmp_path / "runs").iterdir()
    )


def test_concurrent_publish_raises_conflict(spark, tmp_path):
    first_draft = create_draft(spark, str(tmp_path))
    second_draft = create_draft(spark, str(tmp_path))
    first_draft.notes["by"] = "winner"
    first_draft.publish()
    with pytest.raises(PublishConflictError):
        second_draft.publish()
    assert get_live_release(spark, str(tmp_path)).notes == {"by": "winner"}


def test_partition_columns_preserve_type_and_position(spark, tmp_path):
    rows = [("0999", 1), (None, 2), ("2018", 3)]
    assert_rows(
        create_draft(spark, str(tmp_path))
        .replace("years", pairs(spark, rows), partition_by=["key"])
        .collect(),
        rows,
    )


@pytest.mark.parametrize("large", [False, True], ids=["small", "large"])
def test_upserts_and_deletes_match_dict_semantics(
    spark, tmp_path, monkeypatch, treat_tables_as_large, large
):
    monkeypatch.setattr(releases, "MAX_PARTS", 3)
    if large:
        treat_tables_as_large()
    rng = random.Random(4)
    keys = [None, "", *map(str, range(20))]
    expected = {str(i): 0 for i in range(10, 5000 if large else 15)}
    draft = create_draft(spark, str(tmp_path))
    draft.replace("pairs", pairs(spark, expected.items()))
    for step in range(1, 8):
        upserts, deleted_keys = dict.fromkeys(rng.sample(keys, 6), step), rng.sample(
            keys, 6
        )
        deletes_df = pairs(spark, [(key, 0) for key in deleted_keys])
        upserted_df = draft.upsert(
            "pairs", pairs(spark, upserts.items()), ["key"], deletes_df
        )
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | upserts
        assert dict(upserted_df.collect()) == upserts
        assert_rows(draft["pairs"].collect(), expected.items())
    keys_df = pairs(spark, [(key, 0) for key in keys]).select("key")
    matched_df = draft.publish().lookup("pairs", keys_df)
    assert_rows(
        matched_df.collect(),
        [(key, value) for key, value in expected.items() if key in keys],
    )
    assert len(draft.tables["pairs"].parts) <= 3


def test_small_appends_do_not_rewrite_large_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(releases, "MAX_PARTS", 3)
    draft = create_draft(spark, str(tmp_path))
    original_files = set(draft.replace("numbers", spark.range(100_000)).inputFiles())
    for _ in range(6):
        draft.append("numbers", spark.range(1))
    assert original_files < set(draft["numbers"].inputFiles())
    assert draft["numbers"].count() == 100_006


def test_draft_is_discarded_on_error_unless_published(spark, tmp_path):
    for should_publish in (True, False):
        with pytest.raises(InterruptedError), create_draft_from_live(
            spark, str(tmp_path)
        ) as draft:
            draft.append("numbers", spark.range(3))
            if should_publish:
                draft.publish()
            raise InterruptedError
    release = get_live_release(spark, str(tmp_path))
    assert (
        release["numbers"].count() == 3
        and len(list((tmp_path / "runs").iterdir())) == 1
    )


def test_get_live_release_tolerates_missing_history_and_stale_version_hint(
    spark, tmp_path
):
    for _ in range(4):
        create_draft_from_live(spark, str(tmp_path)).publish()
    (tmp_path / "releases/0000000001.json").unlink()
    (tmp_path / "releases/.latest.crc").unlink()
    (tmp_path / "releases/latest").write_text("2")
    assert get_live_release(spark, str(tmp_path)).number == 4


def test_report_part_files_are_merged_with_single_header(spark, tmp_path):
    draft = create_draft(spark, f"{tmp_path}/a [b] c")
    spark.range(0, 6, 1, 3).toDF("nº").write.csv(
        draft.new_file("report", also_at="report.csv"), header=True
    )
    draft.publish()
    assert (tmp_path / "a [b] c/report.csv").read_text().split() == ["nº", *"012345"]
