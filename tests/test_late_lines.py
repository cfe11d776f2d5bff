"""The running late-line report against the batch report."""

import numpy as np

import compare
from basketflow import jobs
from basketflow.operators import lines as L
from basketflow.streaming import late_lines


def test_report_equals_batch_report_after_every_shuffled_batch(spark, tmp_path):
    # Made-up lines: arrival in any order, redeliveries, undatable lines.
    random = np.random.default_rng(3)
    days = np.sort(random.integers(1, 8, 240)) + random.choice([0, 0, 0, -1, 1], 240)
    sent = [
        (int(seq), f"2018-08-{random.integers(10, 28)} 10:00:00", f"a,1,2018-{day + 1:02}-08 12:00:00,c,1.2.3.4")
        for seq, day in enumerate(days)
    ]
    sent += sent[50:60] + [(500, "2018-08-20 00:00:00", "never"), (501, "2018-08-20 00:00:00", " ")]
    sent = [sent[i] for i in random.permutation(len(sent))]
    rows = spark.createDataFrame(sent, "seq long, at string, line string").selectExpr(
        "seq", "cast(at AS timestamp_ntz) AS received_at", "line"
    )
    read = None
    for number, batch in enumerate(rows.randomSplit([1.0] * 5, seed=1)):
        read = batch if read is None else read.unionByName(batch)
        # The same batch again changes nothing.
        for _ in range(2):
            late_lines.late_lines_of_batch(batch, str(tmp_path / "report"), ("stream", number), block=16)
        got = late_lines.read_report(spark, str(tmp_path / "report"))
        assert compare.diff(got.toPandas(), L.late_line_report(read).toPandas()) == []


def test_stream_continues_after_a_stop(spark, tiny, tmp_path):
    from basketflow.sources import tables

    lines = tables.event_lines(spark, tiny)
    for part in ("seq % 3 = 1", "seq % 3 <> 1"):
        lines.where(part).write.mode("append").parquet(str(tmp_path / "event_lines.parquet"))
        stream = tables.line_stream(spark, str(tmp_path), max_files_per_trigger=1)
        late_lines.start_late_line_report(stream, str(tmp_path / "r"), str(tmp_path / "c")).awaitTermination()
    got = late_lines.read_report(spark, str(tmp_path / "r"))
    assert compare.diff(got.toPandas(), jobs.late_line_report(spark, tiny).toPandas()) == []
