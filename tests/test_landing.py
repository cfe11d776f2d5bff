"""Landing areas: files follow the data, and maintenance keeps every line."""

from datetime import date

import pytest
from pyspark.sql import functions as F

import compare
from basketflow import jobs
from basketflow.sources import tables, versions
from basketflow.streaming import ingest


LINES = "seq long, received_at timestamp_ntz, line string"


def _landed(spark, root):
    return jobs.landed_lines(spark, root).select("seq", "received_at", "line", "year", "month", "day")


def _accepted(spark, data_dir):
    return jobs.date_partitions(spark, data_dir).where("year IS NOT NULL").select("line", "year", "month", "day")


def _files(spark, root, day=None):
    files = jobs.landed_lines(spark, root).where("day <=> %s" % day if day else "true")
    return {r[0] for r in files.select("_metadata.file_path").distinct().collect()}


@pytest.fixture
def area(spark, tiny, tmp_path):
    """The landing area and quarantine of the ingest stream, in small files."""
    landed, rejects = str(tmp_path / "landed"), str(tmp_path / "rejects")
    jobs.ingest_installment(spark, tiny, landed, rejects, max_rows_per_file=10)
    return landed, rejects


def test_compaction_keeps_lines_and_merges_files(spark, tiny, area):
    landed, _ = area
    before, old = _landed(spark, landed).toPandas(), _landed(spark, landed)
    compacted = jobs.compact_day_files(spark, landed).collect()
    assert compacted and all(r.files_after == 1 < r.files_before for r in compacted)
    assert compare.diff(_landed(spark, landed).toPandas(), before) == []
    # A reader that began before the change still sees the old state.
    assert compare.diff(old.toPandas(), before) == []
    files = _files(spark, landed)
    assert all(r.files_after <= r.files_before for r in jobs.compact_day_files(spark, landed, target_rows=5).collect())
    assert _files(spark, landed) == files


@pytest.mark.parametrize("damage", ["missing", "half", "extra"])
def test_day_is_rebuilt_where_the_stream_landed_it(spark, tiny, area, damage):
    landed, rejects = area
    expected, others = _accepted(spark, tiny).toPandas(), _files(spark, landed) - _files(spark, landed, 3)
    old = [f for f in versions.latest(spark, landed).folders if f.endswith("/day=3")]
    lines = versions.read(spark, landed, ingest.LANDED_SCHEMA, old)
    damaged = {"missing": lines.limit(0), "half": lines.where("seq % 2 = 0"), "extra": lines.union(lines)}[damage]
    versions.publish(spark, landed, ingest.write_days(damaged, landed), old)
    for _ in range(2):
        got = jobs.rebuild_day_partition(spark, tiny, landed, date(2018, 8, 3))
        assert compare.diff(got.toPandas(), expected) == []
    assert _files(spark, landed) - _files(spark, landed, 3) == others
    # The stream goes on from its checkpoint and finds nothing new.
    jobs.ingest_installment(spark, tiny, landed, rejects)
    assert compare.diff(got.toPandas(), expected) == []


def test_day_without_lines_ends_empty(spark, tiny, area):
    jobs.rebuild_day_partition(spark, tiny, area[0], date(1999, 1, 1))
    assert compare.diff(_landed(spark, area[0]).drop("seq", "received_at").toPandas(), _accepted(spark, tiny).toPandas()) == []


def test_files_keep_both_bounds(spark, tmp_path):
    # Made-up lines: most are short, some longer than a whole file may be.
    lines = [f"p{i},1,2018-0{i % 2 + 1}-08 00:00:00," + "x" * (700 if i % 7 == 0 else 150 if i % 50 else 3000) for i in range(900)]
    rows = spark.createDataFrame([(i, None, line) for i, line in enumerate(lines)], LINES)
    rows.repartition(4).write.parquet(str(tmp_path / "event_lines.parquet"))
    landed = str(tmp_path / "landed")
    jobs.ingest_installment(spark, str(tmp_path), landed, str(tmp_path / "rejects"), 10, 2000)
    files = {}
    for r in _landed(spark, landed).select("line", "_metadata.file_path").collect():
        files.setdefault(r.file_path, []).append(r.line)
    assert sorted(line for held in files.values() for line in held) == sorted(lines)
    assert all(len(held) <= 10 for held in files.values())
    assert all(len(held) == 1 or sum(len(line) + 1 for line in held) <= 2000 for held in files.values())
    assert len(files) < 300
    assert all(r.within_cap for r in jobs.file_rolling_report(spark, landed, 10, 2000).collect())


def test_bounded_files_of_one_batch_are_written_by_many_tasks(spark, tmp_path):
    root, start = str(tmp_path), "make_date(2018, 8, 1 + int(id % 3))"
    lines = spark.range(0, 20_000, 1, 1).selectExpr(
        "id AS seq", "timestamp_ntz '2018-08-03' AS received_at", "repeat('x', int(id % 50)) AS line",
        f"year({start}) AS year", f"month({start}) AS month", f"day({start}) AS day",
    )
    versions.publish(spark, root, ingest.write_days(lines, root, 100, 3000))
    landed = jobs.landed_lines(spark, root)
    assert landed.select("seq").distinct().count() == landed.count() == 20_000
    files = landed.groupBy(F.element_at(F.split("_metadata.file_path", "/"), -1).alias("name"), "roll", "day").agg(
        F.count("*").alias("rows"), F.sum(F.octet_length("line") + 1).alias("bytes")
    ).collect()
    assert all(f["rows"] <= 100 and f["bytes"] <= 3000 for f in files)
    assert len({f["name"].split("-")[1] for f in files}) > 1
    # Files are full but for the last one of each task and day.
    assert len(files) < 20_000 / 100 * 1.7


def test_batches_are_bounded_by_bytes(spark, tiny, tmp_path):
    source, landed = f"{tmp_path}/event_lines.parquet", str(tmp_path / "landed")
    tables.event_lines(spark, tiny).repartition(6).write.parquet(source)
    largest = max(p.stat().st_size for p in (tmp_path / "event_lines.parquet").glob("*.parquet"))
    jobs.ingest_installment(spark, str(tmp_path), landed, str(tmp_path / "rejects"), max_bytes_per_trigger=2 * largest)
    batches = versions.latest(spark, landed).batches
    assert max(batches.values()) >= 2
    assert _landed(spark, landed).count() == _accepted(spark, tiny).count()


def test_every_state_stays_readable(spark, tmp_path):
    # Made-up lines of two days in three installments.
    source, landed = tmp_path / "source", str(tmp_path / "landed")
    sent = [["a,1,2018-01-08 00:00:00"], ["b,1,2018-02-08 00:00:00", "é,1,2018-01-08 00:00:00"], [" "]]
    for day, lines in enumerate(sent, 1):
        rows = spark.createDataFrame([(day, None, line) for line in lines], LINES)
        rows.write.mode("append").parquet(str(source / "event_lines.parquet"))
        jobs.land_and_tidy(spark, str(source), landed, str(tmp_path / "rejects"), f"2018-08-0{day}")
    got = {(str(r.as_of), r.day): (r.rows, r.bytes) for r in jobs.landing_history(spark, landed).collect()}
    first, second, accented = (len(line.encode()) for line in sent[0] + sent[1])
    later = {1: (2, first + accented), 2: (1, second)}
    assert got == {("2018-08-01", 1): (1, first), **{(f"2018-08-0{v}", d): n for v in (2, 3) for d, n in later.items()}}


def test_tidying_opens_no_file_of_an_unchanged_day(spark, tmp_path):
    # Made-up lines of three days, one day per installment.
    source, landed = tmp_path / "source", str(tmp_path / "landed")
    for day in (1, 2, 3):
        rows = spark.createDataFrame([(day, None, f"a,1,2018-0{day}-08 00:00:00")], LINES)
        rows.coalesce(1).write.mode("append").parquet(str(source / "event_lines.parquet"))
        jobs.land_and_tidy(spark, str(source), landed, str(tmp_path / "rejects"), f"2018-08-0{day}")
        if day == 1:
            # Whoever opens this file from now on fails.
            (folder,) = versions.latest(spark, landed).folders
            (file,) = (tmp_path / "landed/files" / folder).glob("*/*.parquet")
            file.write_bytes(b"damaged for the test")
    assert [f[-5:] for f in sorted(versions.latest(spark, landed).folders, key=lambda f: f[-1])] == ["day=1", "day=2", "day=3"]


def test_change_of_replaced_folders_is_refused(spark, area):
    landed, _ = area
    old = versions.latest(spark, landed).folders[:1]
    versions.publish(spark, landed, removed=old)
    with pytest.raises(RuntimeError):
        versions.publish(spark, landed, removed=old)
    assert not tables.create_file(spark, f"{landed}/versions/{1:012d}", "{}")


def test_erasing_a_buyer_touches_only_its_days(spark, tmp_path):
    # Made-up lines: 1.2.3.4 in several spellings, in field 5, another field and
    # an undatable line; 11.2.3.4 is someone else.
    kept = ["a,1,2018-01-08 00:00:00,c,11.2.3.4", "b,1,2018-02-08 00:00:00,c,5.6.7.8", "b,1,2018-02-08 00:00:00,c,1.2.3.4.5"]
    gone = ["a,1,2018-01-08 00:00:00,c,1.2.3.4\t", "a,001.02.3.4 ,2018-01-08 00:00:00", "only,1,2018-03-08 00:00:00,c,1.2.3.4"]
    bad_kept, bad_gone = ["x,y"], ["never, 1.2.3.4"]
    rows = [(i, None, line) for i, line in enumerate([*kept, *gone, *bad_kept, *bad_gone])]
    spark.createDataFrame(rows, LINES).coalesce(1).write.parquet(str(tmp_path / "event_lines.parquet"))
    landed, rejects = str(tmp_path / "landed"), str(tmp_path / "rejects")
    # One line a file: some files lose all they hold.
    jobs.ingest_installment(spark, str(tmp_path), landed, rejects, 1, 10_000)
    assert jobs.most_frequent_address(spark, str(tmp_path)) == ["1.2.3.4"]
    untouched = _files(spark, landed, 2)
    for _ in range(2):
        got = jobs.erase_buyer_lines(spark, landed, rejects, ["01.2.3.4"]).collect()
        assert sorted((r.line, r.day) for r in got if r.day) == [(kept[0], 1), (kept[2], 2), (kept[1], 2)]
        assert [r.line for r in got if r.day is None] == bad_kept
    assert _files(spark, landed, 2) == untouched
    # No file holds the address any more, whichever version it belongs to.
    stored = spark.read.option("recursiveFileLookup", True).schema("line string")
    for root, left in ((landed, kept), (rejects, bad_kept)):
        assert {r.line for r in stored.parquet(f"{root}/files").collect()} == set(left)
    first = versions.history(spark, landed)[0]
    assert versions.read(spark, landed, ingest.LANDED_SCHEMA, first.folders).count() == 3


def test_landing_without_accepted_lines_is_empty(spark, tmp_path):
    # Made-up lines without a date.
    bad = spark.createDataFrame([(1, "never")], "seq long, line string")
    bad = bad.select("seq", F.lit(None).cast("timestamp_ntz").alias("received_at"), "line")
    bad.write.parquet(str(tmp_path / "event_lines.parquet"))
    assert jobs.stream_ingest(spark, str(tmp_path)).count() == 0
