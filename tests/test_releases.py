"""Test publishing releases and reading them back."""

import csv
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from staylens.sources.files import Folder
from staylens.sources.releases import FILE_FORMATS, REPLACED, Releases, newest_rows
from staylens.sources.report_folder import ReportFolder
from tests.comparing import assert_rows_equal

BLANK_TEXTS = (None, "", " ", " a ", "\t", "null", "\\N")
EDGE_CASE_TEXTS = (
    *BLANK_TEXTS,
    '"',
    '""',
    'a"b,c',
    "a\nb",
    "a\r\nb",
    "a\r",
    "\\",
    '\\"',
    "#",
    "宿　😀",
)


@pytest.fixture
def releases(spark, tmp_path):
    return Releases(spark, str(tmp_path))


def table(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, value int")


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_edge_case_strings_round_trip(spark, releases, file_format):
    rows = [
        (first, last, 1 / 3, None)
        for first in EDGE_CASE_TEXTS
        for last in EDGE_CASE_TEXTS
    ]
    schema = "first string, last string, rate double, count long"
    source_df = spark.createDataFrame(rows, schema).select(
        "first", "rate", "count", "last"
    )
    releases.publish({"texts": source_df}, file_format)
    assert releases.latest("texts").dtypes == source_df.dtypes
    assert_rows_equal(releases.latest("texts"), source_df.collect())


def test_csv_has_a_header_and_standard_quoting(spark, releases):
    release = releases.publish(
        {"full": table(spark, ('a,"b"\n', 1)).coalesce(1), "empty": table(spark)}, "csv"
    )
    for name, rows in {"full": [['a,"b"\n', "1"]], "empty": []}.items():
        (path,) = Path(releases.location(name, release)).glob("*.csv")
        with path.open(newline="") as file:
            assert list(csv.reader(file)) == [["key", "value"], *rows]


def test_failed_publish_preserves_previous_release(spark, releases):
    releases.publish(
        {"first": table(spark, ("a", 1)), "second": table(spark, ("a", 1))}
    )
    failing_df = table(spark, ("b", 2)).withColumn(
        "value", F.raise_error("stopped").cast("int")
    )
    with pytest.raises(PySparkException):
        releases.publish({"first": table(spark, ("b", 2)), "second": failing_df})
    assert_rows_equal(releases.latest("first"), [("a", 1)])
    releases.publish(
        {"first": table(spark, ("c", 3)), "second": table(spark, ("c", 3))}
    )
    assert_rows_equal(releases.latest("second"), [("c", 3)])
    assert_rows_equal(releases.history("first").drop("release"), [("a", 1), ("c", 3)])


def test_upsert_keeps_latest_row_even_with_null_values(spark, releases):
    releases.publish({"rows": table(spark, ("a", 1), ("b", 2))})
    releases.publish({"rows": table(spark, ("b", None), ("c", 3))})
    assert_rows_equal(
        newest_rows(releases.history("rows"), ["key"]),
        [("a", 1), ("b", None), ("c", 3)],
    )


def test_snapshot_supersedes_earlier_releases_only_after_commit(spark, releases):
    for value in (1, 2):
        releases.publish({"rows": table(spark, ("a", value))})
    with pytest.raises(OSError), releases.draft() as draft:
        draft.write_snapshot("rows", table(spark, ("unfinished", 0)))
        raise OSError("stopped")
    assert_rows_equal(releases.history("rows").drop("release"), [("a", 1), ("a", 2)])
    with releases.draft() as draft:
        draft.write_snapshot("rows", table(spark, ("a", 2), ("b", 0)))
    releases.publish({"rows": table(spark, ("a", 3))})
    assert len(releases.ids("rows")) == 2
    assert_rows_equal(
        newest_rows(releases.history("rows"), ["key"]), [("a", 3), ("b", 0)]
    )


@pytest.mark.parametrize("target", ["_releases/", "archive/00000000", "current"])
def test_stable_path_never_exposes_partial_or_mixed_reports(
    spark, tmp_path, monkeypatch, target
):
    reports = ReportFolder(spark, str(tmp_path))
    original_rename = Folder.rename
    reports.publish({"rows": table(spark, ("a", 1))})

    def failing_rename(folder, source, destination):
        if destination.startswith(target):
            raise OSError("stopped")
        original_rename(folder, source, destination)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "rename", failing_rename)
        reports.publish({"rows": table(spark, ("a", 2))})
    assert_rows_equal(
        reports.latest("rows"), [("a", 1 if target == "_releases/" else 2)]
    )
    if target != "current":
        assert_rows_equal(spark.read.parquet(reports.path("rows")), [("a", 1)])
    reports.publish({"rows": table(spark, ("a", 3))})
    assert_rows_equal(spark.read.parquet(reports.path("rows")), [("a", 3)])


def test_replacing_a_key_drops_all_its_earlier_rows_and_no_others(spark, releases):
    releases.publish({"rows": table(spark, ("a", 1), ("a", 2), ("b", 3), ("c", 4))})
    releases.publish(
        {
            "rows": table(spark, ("a", 5)),
            REPLACED: table(spark, ("a", 0), ("b", 0)).select("key"),
        }
    )
    releases.publish({"rows": table(spark, ("a", 6))})
    assert_rows_equal(releases.current("rows", ["key"]), [("a", 5), ("a", 6), ("c", 4)])


def test_new_release_is_latest_after_old_releases_expire(spark, releases, tmp_path):
    old_releases = [
        releases.publish({"rows": table(spark, ("a", value))}) for value in (1, 2, 3)
    ]
    for release in old_releases[:2]:
        (tmp_path / "_releases" / f"{release}.json").unlink()
    releases.publish({"rows": table(spark, ("a", 4))})
    assert_rows_equal(releases.latest("rows"), [("a", 4)])


def test_publish_preserves_unrelated_files(spark, releases, tmp_path):
    (tmp_path / "rows").mkdir()
    (tmp_path / "rows" / "notes.txt").write_text("keep me")
    for value in (1, 2):
        releases.publish({"rows": table(spark, ("a", value))})
    assert (tmp_path / "rows" / "notes.txt").read_text() == "keep me"
    assert_rows_equal(releases.latest("rows"), [("a", 2)])


def test_unknown_tables_and_formats_raise(spark, releases):
    with pytest.raises(FileNotFoundError):
        releases.latest("rows")
    with pytest.raises(ValueError, match="unknown file format"):
        releases.publish({"rows": table(spark)}, "xlsx")
