"""The stored history of daily rankings. All notes are made up for the tests."""

from __future__ import annotations

import datetime as dt

from shelfrank import cli
from shelfrank.plans import home_page
from shelfrank.session import RUN_DATE_KEY

KIND = "note_id long, content string, update_time timestamp"


def at(day: int) -> dt.datetime:
    return dt.datetime(2026, 1, day, 12, tzinfo=dt.timezone.utc)


def test_history_keeps_other_days_and_empties_a_day_without_ranking(spark, tmp_path):
    folder, out = str(tmp_path / "tables"), str(tmp_path / "history")
    path = f"{folder}/notes.parquet"
    rows = [(1, "aaaa", at(2)), (2, "aa", None), (3, "aaaaaa", at(4)), (4, None, at(3)), (1, "aaaaaaaa", at(5))]
    spark.createDataFrame(rows, KIND).write.parquet(path)
    found = home_page.note_ranking_history(spark, folder, out_dir=out).orderBy("run_date", "rank").collect()
    assert [(r["run_date"].day, r["item_id"], r["previous_rank"]) for r in found] == [
        (2, 1, None), (2, 2, None),
        (3, 1, 1), (3, 2, 2),
        (4, 3, None), (4, 1, 1), (4, 2, 2),
        (5, 1, 2), (5, 3, 1), (5, 1, 2), (5, 2, 3)]
    # Later the first day's notes turn out to be empty: only that day changes.
    spark.createDataFrame([(9, None, at(2)), (3, "a", at(4))], KIND).write.mode("overwrite").parquet(path)
    found = home_page.note_ranking_history(spark, folder, out_dir=out, run_dates=["2026-01-02"])
    assert {r["run_date"].day for r in found.select("run_date").collect()} == {3, 4, 5}
    assert found.where("run_date = '2026-01-04'").count() == 3


def test_versions_that_arrive_later_are_merged(spark, tmp_path):
    folder, out = str(tmp_path / "tables"), str(tmp_path / "versions")
    kind = "note_id long, user_id long, content string, rating string, update_time timestamp"
    rows = [(1, 7, "b", "4", at(3)), (1, 7, "", None, None), (2, 8, None, "5", at(1)), (1, 7, "a", "4", at(2)), (1, 7, "b", "5", at(6))]
    for arrived in (rows[:2], rows[:2], rows[2:4], rows[1:]):
        spark.createDataFrame(arrived, kind).write.mode("overwrite").parquet(f"{folder}/notes.parquet")
        found = home_page.note_version_history(spark, folder, out_dir=out).collect()
    day = lambda t: t and t.day
    assert sorted((r["note_id"], r["version"], r["content"], day(r["valid_from"]), day(r["valid_to"])) for r in found) == [
        (1, 1, "", None, 2), (1, 2, "a", 2, 3), (1, 3, "b", 3, 6), (1, 4, "b", 6, None), (2, 1, None, 1, None)]
    assert spark.read.parquet(out).count() == 5


def test_history_without_times_is_empty(spark, tmp_path):
    spark.createDataFrame([(1, "a", None)], KIND).write.parquet(str(tmp_path / "notes.parquet"))
    assert home_page.note_ranking_history(spark, str(tmp_path), out_dir=str(tmp_path / "history")).collect() == []


def test_the_command_line_names_the_lasting_folder(spark, tmp_path):
    source, out = str(tmp_path / "tables"), tmp_path / "daily"
    spark.createDataFrame([(1, "abc", at(1))], KIND).selectExpr("*", "'5' AS rating").write.parquet(f"{source}/notes.parquet")
    day = spark.conf.get(RUN_DATE_KEY)
    try:
        for result in ("first", "second"):
            cli.main(["note_quality_daily", source, str(tmp_path / result), "--run-date", "2026-01-01", "--out-dir", str(out)])
    finally:  # the command line shares the tests' session
        spark.conf.set(RUN_DATE_KEY, day)
    assert spark.read.parquet(str(out / "ranking")).count() == 1
