"""Tests for block-wise scans of large files and column type inference, using synthetic files with malformed lines."""

import math
import random
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tests.comparison import assert_same_rows, collect_rows
from tests.downloads import downloads, parse_csv_lines, records, write_text_files
from tests.leagues import SEASON, SEASONS, write_tables
from touchline import schemas
from touchline.plans.catalogue import TYPED_STATISTICS, infer_statistics_schema
from touchline.sources import season_files
from touchline.sources.csv_lines import open_files
from touchline.sources.inferred_columns import (
    infer_column_types,
    profile_columns,
    with_typed_columns,
)
from touchline.sources.snapshots import get_current_snapshot
from touchline.sources.tables import InputTables

TYPED_FILES = {
    f"north/{SEASON}/playerstats.csv": (
        "id,gw,form,Form,,shots,shots,huge,tiny,rate,fit,mixed,never,endless,season\n"
        "1,1,2.0,a,x,3.0,x,9223372036854775808,1e-30,1e2,TRUE,1,,inf,spring\n"
        '2,1,3,"b,c",x,-4,x,1,0,2.5,false,true,NaN,1,\n'
        "3,1,unreadable,,,words,,,,,,,,,\n"
    ),
    f"north/{SEASONS[0]}/playerstats/playerstats.csv": "gw,id,rate,exact\n38,1,7,9007199254740993\n38,1,7,\n",
    f"north/{SEASON}/players.csv": "player_id,team_code\n1,10\n2,10\n",
    f"north/{SEASON}/teams.csv": "code,id\n10,1\n",
    f"north/{SEASON}/By Gameweek/GW1/fixtures.csv": "home_team,away_team,home_team_elo,away_team_elo\n1,2,3,4\n",
}


def reference_column_catalog(data_dir: str):
    row_counts = Counter()
    raw_values = defaultdict(lambda: defaultdict(list))
    lines = {}
    for record in records(
        data_dir, r"/playerstats\.csv$", schemas.STATS_FILE, keys=("id", "gw")
    ):
        if record["file_id"] not in lines:
            lines[record["file_id"]] = dict(parse_csv_lines(record["content"]))
        header, fields = (
            lines[record["file_id"]][line_no]
            for line_no in (min(lines[record["file_id"]]), record["line_no"])
        )
        row_counts[record["season"]] += 1
        for name in set(header) - {""}:
            raw_values[name][record["season"]].append(fields[header.index(name)])

    for name, by_season in raw_values.items():
        non_null = {
            season: [text for text in by_season[season] if text not in ("", "NaN")]
            for season in row_counts
        }
        values = set().union(*non_null.values())
        if all(
            re.fullmatch(r"[-+.\de]+", text) and math.isfinite(float(text))
            for text in values
        ):
            fits_bigint = values and all(
                Decimal(text) % 1 == 0 and -(2**63) <= Decimal(text) < 2**63
                for text in values
            )
            data_type = "bigint" if fits_bigint else "double"
        else:
            data_type = (
                "boolean"
                if {text.lower() for text in values} <= {"true", "false"}
                else "string"
            )
        for season, row_count in row_counts.items():
            numbers = (
                list(map(float, non_null[season]))
                if data_type in ("bigint", "double")
                else []
            )
            min_max = min(numbers, default=None), max(numbers, default=None)
            yield season, name, data_type, row_count, len(by_season[season]), len(
                non_null[season]
            ), *min_max


def test_splitting_large_file_across_tasks_preserves_records_and_quarantine(
    spark, configure, tmp_path
):
    rng = random.Random(21)
    edge_cases = [
        "",
        "\r",
        "1,2",
        ",1,x,1.0",
        "1,1,x,tbc",
        '7,7,"Lee, ""Ace""",NaN\r',
        "8,8,lone\rreturn,1",
    ]
    lines = [
        (
            rng.choice(edge_cases)
            if rng.random() < 0.1
            else f"{n},{n % 38},Žoão {n},{n / 8}"
        )
        for n in range(5000)
    ]
    files = {
        f"north [1]/{SEASON}/playerstats.csv": "\N{BYTE ORDER MARK}"
        + "\r\n" * 9000
        + "id,gw,web_name,form\n",
        f"south/{SEASON}/playerstats.csv": "form,gw,id\n1.5,2,3",
        f"east/{SEASON}/playerstats.csv": "id,gw\n\n",
        f"west/{SEASON}/playerstats.csv": "\n",
    }
    files[next(iter(files))] += "\n".join(lines)
    data_dir = write_tables(tmp_path, source_files=downloads(files))
    table_result = season_files.load_files(
        InputTables(spark, data_dir).files, season_files.STATS
    )

    configure({"spark.sql.files.maxPartitionBytes": "8192"})
    files_df = season_files.list_downloaded_files(
        spark, write_text_files(tmp_path / "files", files)
    )
    assert (
        len(open_files(files_df.filter("path LIKE 'north%'"))._lines.inputFiles()) > 10
    )
    scan_result = season_files.load_files(files_df, season_files.STATS)
    for attr in ("records", "rejected", "skipped"):
        expected = collect_rows(getattr(table_result, attr).drop("file_id"))
        assert expected
        assert_same_rows(
            collect_rows(getattr(scan_result, attr).drop("file_id")), expected
        )


def test_file_listing_filters_by_gameweek(spark, tmp_path):
    names = [
        "teams.csv",
        "By Gameweek/GW1/fixtures.csv",
        "By Gameweek/GW12/fixtures.csv",
    ]
    root = write_text_files(
        tmp_path, {f"north/{SEASON}/{name}": "id\n" for name in names}
    )
    files_df = season_files.list_downloaded_files(spark, root, gameweeks=[1])
    assert {row.path for row in files_df.collect()} == {
        f"north/{SEASON}/{name}" for name in names[:2]
    }
    assert season_files.load_files(files_df, season_files.STATS).records.isEmpty()


def test_column_catalog_of_sample_files_matches_reference(spark, medium_dir):
    assert_same_rows(
        collect_rows(infer_statistics_schema(spark, medium_dir)),
        reference_column_catalog(medium_dir),
    )


def test_types_are_inferred_from_values_and_preserved_in_stored_tables(spark, tmp_path):
    data_dir = write_tables(tmp_path, source_files=downloads(TYPED_FILES))
    catalog_df = infer_statistics_schema(spark, data_dir, tmp_path / "out")
    assert [dtype for _, dtype in catalog_df.dtypes] == ["string"] * 3 + [
        "bigint"
    ] * 3 + ["double"] * 2
    assert_same_rows(collect_rows(catalog_df), reference_column_catalog(data_dir))

    expected = {
        "form_in_file": ("string", "a"),
        "shots": ("bigint", 3),
        "huge": ("double", 2.0**63),
        "tiny": ("double", 1e-30),
        "rate": ("double", 100.0),
        "fit": ("boolean", True),
        "mixed": ("string", "1"),
        "never": ("double", None),
        "endless": ("string", "inf"),
        "season_in_file": ("string", "spring"),
        "exact": ("bigint", None),
    }
    snapshot = get_current_snapshot(spark, tmp_path / "out")
    typed_df = snapshot.read(TYPED_STATISTICS)
    training_df = snapshot.read("training").withColumnRenamed("player_id", "id")
    for df in (typed_df, training_df):
        first_row = df.filter("id = 1 AND gw = 1").first()
        assert {
            name: (dtype, first_row[name])
            for name, dtype in df.dtypes
            if name in expected
        } == expected
    assert (dict(typed_df.dtypes)["form"], dict(training_df.dtypes)["form"]) == (
        "bigint",
        "double",
    )
    assert {row.exact for row in typed_df.collect()} == {
        None,
        2**53 + 1,
    } and typed_df.count() == 4


@pytest.mark.parametrize(
    "limit, expected", [(1, [(1, '{"b":"x"}'), (2, "{}")]), (2, [(1, "x"), (2, None)])]
)
def test_columns_beyond_limit_are_packed_into_json_column(spark, limit, expected):
    raw_df = spark.sql(
        "SELECT 's' AS season, explode(array(map('a', '1', 'b', 'x'), map('a', '2'))) AS texts"
    )
    typed_df, _ = with_typed_columns(
        raw_df, infer_column_types(profile_columns(raw_df)), (), limit
    )
    assert collect_rows(typed_df.drop("season")) == expected
