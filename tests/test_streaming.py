"""Streams fed in arrival order over several files, stopped and restarted."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.plans import flights as fl
from quarry.plans import messages as msg
from quarry.streaming import flights as fs
from quarry.streaming import messages as ms


def _arrivals(spark, df, order_col, parts):
    """Write ``df`` as ``parts`` files in arrival order; return (folder, file list)."""
    folder = tempfile.mkdtemp(prefix="arrivals-")
    staged = os.path.join(folder, "staged")
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{staged}/{p:03d}")
    return folder, staged


def _release(staged, target, upto):
    os.makedirs(target, exist_ok=True)
    for p in sorted(os.listdir(staged))[:upto]:
        src = os.path.join(staged, p)
        for f in os.listdir(src):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(target, f"{p}-{f}")):
                os.link(os.path.join(src, f), os.path.join(target, f"{p}-{f}"))


def test_incremental_load_survives_restart(spark, small):
    lines = msg.sms_lines(spark, small)
    folder, staged = _arrivals(spark, lines, "logged_at", 4)
    arrived = os.path.join(folder, "arrived")
    job = os.path.join(folder, "job")
    _release(staged, arrived, 2)
    first = ms.incremental_load(spark, arrived, lines.schema, job, files_per_batch=1).count()
    _release(staged, arrived, 4)
    final = ms.incremental_load(spark, arrived, lines.schema, job, files_per_batch=1)
    expected = msg.messages(spark, small)
    assert 0 < first < final.count()
    assert final.count() == final.select("line_id").distinct().count() == expected.count()
    assert final.exceptAll(expected).count() == 0


def test_label_counts_include_late_lines(spark, small):
    lines = msg.sms_lines(spark, small)
    folder, staged = _arrivals(spark, lines, "logged_at", 3)
    arrived = os.path.join(folder, "arrived")
    _release(staged, arrived, 3)
    got = ms.run_label_counts(spark, arrived, lines.schema, os.path.join(folder, "job"), files_per_batch=1)
    valid = msg.messages(spark, small).where(F.col("sent_at").isNotNull())
    assert got.agg(F.sum("messages")).first()[0] == valid.count()


def test_carrier_stream_ignores_resent_records(spark, small):
    records = fl.flights(spark, small)
    folder, staged = _arrivals(spark, records.unionAll(records.limit(100)), "FlightNum", 3)
    arrived = os.path.join(folder, "arrived")
    job = os.path.join(folder, "job")
    _release(staged, arrived, 1)
    fs.run_carrier_stream(spark, arrived, records.schema, job, files_per_batch=1)
    _release(staged, arrived, 3)
    got = {r.UniqueCarrier: r for r in fs.run_carrier_stream(spark, arrived, records.schema, job, files_per_batch=1).collect()}
    typed = fl.typed_flights(records.distinct())
    expect = {r.UniqueCarrier: r for r in typed.groupBy("UniqueCarrier").agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(F.col("ArrDelay") > 15).alias("delayed")).collect()}
    assert {k: (v.flights, v.delayed) for k, v in got.items()} == {k: (v.flights, v.delayed) for k, v in expect.items()}


def test_scoring_stream_equals_batch_scoring(spark, small):
    folder = tempfile.mkdtemp(prefix="score-")
    model = msg.fit_plain_model(spark, small)
    model.write().save(f"{folder}/model")
    lines = msg.sms_lines(spark, small)
    arrivals, staged = _arrivals(spark, lines, "logged_at", 2)
    arrived = os.path.join(arrivals, "arrived")
    _release(staged, arrived, 2)
    streamed = ms.run_scoring(spark, arrived, lines.schema, f"{folder}/model", f"{folder}/job", files_per_batch=1)
    batch = ms.score_lines(lines, model)
    a = {r.line_id: r.probability for r in streamed.collect()}
    b = {r.line_id: r.probability for r in batch.collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-12 for k in a)


def test_load_resumes_in_the_folder_it_is_given(spark, small, tmp_path):
    folder = str(tmp_path / "job")
    once = ms.sms_incremental_load(spark, small, folder).count()
    again = ms.sms_incremental_load(spark, small, folder)
    assert again.count() == again.select("line_id").distinct().count() == once > 0
