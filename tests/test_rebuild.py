"""End-to-end tests for a single full rebuild of the sample data and its downstream consumers."""

import csv
import gzip
import hashlib
import json
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from latelane.cli import main
from latelane.operators.dashboard import Selection
from latelane.operators.model import Model
from latelane.operators.quality import DataQualityError
from latelane.plans import snapshot, workbook
from latelane.queries import builds, dashboard, facts
from latelane.sources.releases import ReleaseNotFoundError, get_live_release
from latelane.sources.schemas import SOURCES
from tests.support import (
    VALID_EXPORT,
    assert_matches_sql,
    assert_rows,
    read_rows,
    run_sql,
    sql_rows,
    write_export,
)


@pytest.fixture(scope="module")
def export(sample, tmp_path_factory):
    return write_export(
        tmp_path_factory.mktemp("export"),
        {name: read_rows(sample, name) for name in SOURCES},
    )


@pytest.fixture(scope="module")
def build(spark, export, tmp_path_factory):
    output = str(tmp_path_factory.mktemp("build"))
    assert main(["rebuild", export, output]) == 0
    return get_live_release(spark, output)


@pytest.fixture(scope="module")
def snapshot_location(build, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("snapshot"))
    assert main(["snapshot", build.output, location]) == 0
    return location


def read_part_lines(directory, opener=open):
    for part in sorted(Path(directory).glob("part-*")):
        with opener(part, "rt", encoding="utf-8", newline="") as file:
            yield list(file)


@pytest.mark.parametrize("name", SOURCES)
def test_sources_are_stored_unaltered(build, sample, name):
    assert_rows(
        build[name].select(*SOURCES[name].columns).collect(),
        map(dict.values, read_rows(sample, name)),
    )


@pytest.mark.parametrize(
    "name", ["order_fact", "seller_fact", "category_fact", "seller_components"]
)
def test_stored_model_matches_sql(build, sample, name):
    assert_matches_sql(build[name], sample, getattr(facts, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", builds.REPORT_SQL)
def test_csv_reports_match_sql(build, sample, name):
    dtypes, expected = run_sql(sample, builds.REPORT_SQL[name])
    converters = [
        {"string": str, "bigint": int, "double": float}[dtype] for _, dtype in dtypes
    ]
    rows = []
    for header, *records in map(
        csv.reader, read_part_lines(build.files[f"reports/{name}"])
    ):
        assert header == [column for column, _ in dtypes]
        rows += [
            [
                convert(text) if text else None
                for convert, text in zip(converters, record)
            ]
            for record in records
        ]
    assert_rows(rows, expected, ordered=name.endswith("priority"))


@pytest.mark.parametrize(
    ("content", "verdict"),
    # Synthetic malformed files.
    [
        (b"", "bad_header"),
        (b"seller id\n", "bad_header"),
        (b"seller_id,seller_city,seller_state\ns,,,", "long_record"),
    ],
)
def test_malformed_file_fails_build(spark, tmp_path, capsys, content, verdict):
    export_dir = write_export(tmp_path / "export", VALID_EXPORT)
    Path(f"{export_dir}/sellers.csv").write_bytes(content)
    assert main(["rebuild", export_dir, f"{tmp_path}/build"]) == 1
    assert f"sellers.csv, verdict={verdict}" in capsys.readouterr().err
    assert main(["status", f"{tmp_path}/build"]) == 1


def test_snapshot_contains_components_without_order_or_customer_ids(
    spark, snapshot_location, sample
):
    tables = snapshot.read_snapshot(spark, snapshot_location)
    for name, statement in builds.SNAPSHOT_MEMBER_SQL.items():
        assert_matches_sql(tables[name], sample, statement)
    release = get_live_release(spark, snapshot_location)
    lines = (
        line
        for name in tables
        for part in read_part_lines(release.files[name], gzip.open)
        for line in part
    )
    values = {value for line in lines for value in json.loads(line).values()}
    ids = sql_rows(
        sample,
        "SELECT order_id, customer_id, customer_unique_id FROM market_orders NATURAL JOIN customers",
    )
    assert not values & {value for row in ids for value in row.values() if value}


def test_snapshot_is_not_written_when_reconciliation_fails(spark, build, tmp_path):
    model = Model(
        build, monthly_components=build["monthly_components"].filter("state <> 'KV'")
    )
    with pytest.raises(DataQualityError, match="snapshot_orders"):
        snapshot.write_snapshot(spark, model, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_dashboard_requires_only_snapshot(spark, snapshot_location, sample):
    view_df = snapshot.dashboard_view(spark, snapshot_location, dashboard.VIEWS)
    assert_matches_sql(view_df, sample, dashboard.DASHBOARD_VIEW_SQL)


def test_missing_or_corrupt_snapshot_raises(spark, snapshot_location, tmp_path):
    with pytest.raises(snapshot.SnapshotUnreadableError):
        snapshot.read_snapshot(spark, str(tmp_path))
    location = str(shutil.copytree(snapshot_location, tmp_path / "copy"))
    # Simulate a corrupt part file.
    next(
        Path(get_live_release(spark, location).files["sellers"]).glob("part-*")
    ).write_bytes(b"not gzip")
    with pytest.raises(snapshot.SnapshotUnreadableError):
        snapshot.dashboard_view(spark, location, {"all": Selection()})


def test_new_session_can_query_build(spark, build):
    session = spark.newSession()
    assert {*SOURCES, "order_fact", "seller_fact", "category_fact"} <= set(
        workbook.register_views(session, build.output)
    )
    statement = "WITH years AS (SELECT DISTINCT purchase_year FROM order_fact) SELECT * FROM years ORDER BY 1 DESC; "
    assert workbook.run_query(session, statement).collect() == [
        ("2018",),
        ("2017",),
        ("2016",),
    ]


@pytest.mark.parametrize(
    "statement",
    [
        "DROP VIEW sellers",
        "INSERT INTO sellers VALUES ('a', 'b', 'c')",
        "WITH none AS (SELECT * FROM sellers LIMIT 0) INSERT OVERWRITE sellers SELECT * FROM none",
        "FROM sellers INSERT INTO sellers SELECT *",
        "SELECT 1); DROP VIEW sellers; (SELECT 1",
        "SELECT 1) UNION ALL (SELECT 2",
        "EXPLAIN DROP VIEW sellers",
        "RESET",
        "SET spark.sql.ansi.enabled = false",
    ],
)
def test_run_query_rejects_non_query_statements(spark, statement):
    with pytest.raises(workbook.NotAQueryError):
        workbook.run_query(spark, statement)


@pytest.mark.parametrize(
    "statement",
    ["SELECT 1; -- note", "EXPLAIN SELECT 1", "-- why\nexplain formatted VALUES 1"],
)
def test_run_query_accepts_comments_and_explain(spark, statement):
    assert workbook.run_query(spark, statement).count() == 1


def test_sql_command_outputs_all_rows(spark, build, tmp_path, capsys):
    assert main(["sql", build.output, "SELECT * FROM range(2500)"]) == 0
    assert capsys.readouterr().out.split() == ["id", *map(str, range(2500))]
    assert (
        main(
            [
                "sql",
                build.output,
                "SELECT * FROM order_fact",
                "--to",
                f"{tmp_path}/rows",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/rows").count() == build["order_fact"].count()


def test_facts_are_sorted_by_state_and_cases_command_applies_filters(build, tmp_path):
    for file in build["order_fact"].inputFiles():
        states = [
            state or "" for state in pq.read_table(file)["customer_state"].to_pylist()
        ]
        assert states == sorted(states)
    assert (
        main(["cases", build.output, str(tmp_path), "--year", "2018", "--state", "KV"])
        == 0
    )
    [late_count] = (
        build["monthly_components"]
        .filter("year = '2018' AND state = 'KV'")
        .selectExpr("sum(late)")
        .first()
    )
    assert (
        get_live_release(build.spark, str(tmp_path))["cases"].count() == late_count > 0
    )


def test_empty_output_raises_release_not_found(spark, tmp_path):
    with pytest.raises(ReleaseNotFoundError):
        workbook.register_views(spark, str(tmp_path))


def test_downstream_commands_print_expected_output(
    build, snapshot_location, sample, tmp_path, capsys
):
    for command, expected in [
        (["status", build.output], build.files["reports/summary"]),
        (
            ["sql", build.output, "SELECT count(*) AS known FROM category_translation"],
            "known\n58",
        ),
        (["workbook", build.output], "cancellation_pct"),
        (["findings", build.output], "top_seller_id"),
        (["query", "diagnostics.lane_priority", sample], "seller_state"),
        (
            [
                "train",
                "delivery-time",
                build.output,
                f"{tmp_path}/model",
                "--cutoff",
                "2018-06-01",
            ],
            "promises_kept",
        ),
        (["dashboard", snapshot_location, "--state", "KV", "--minimum", "30"], "focus"),
        (["dashboard", snapshot_location, "--state", "none"], "orders_without_reviews"),
        (
            ["seller-queue", snapshot_location, str(tmp_path), "--year", "2018"],
            "seller_queue",
        ),
    ]:
        assert main(command) == 0
        assert expected in capsys.readouterr().out
