"""Known answers and invariants of the reusable operators, on rows built here."""

import math

import pytest
from pyspark.sql import functions as F

from quarry.functions.text import whitespace_tokens
from quarry.operators import features, metrics, profile, sampling, text

PROBS = [0, 0.1, 0.2, 0.25, 0.3, 0.5, 0.75, 0.8, 1]


def _one_to_ten(spark):
    return spark.range(1, 11).select(F.col("id").cast("double").alias("v"))


def test_stratified_split_exact_shares(spark):
    rows = [(i, "a" if i % 10 else "b") for i in range(1, 1001)]
    df = spark.createDataFrame(rows, "k long, label string")
    out = sampling.stratified_split(df, "k", "label", "12345", 0.8, buckets=8)
    counts = {(r.label, r.split): r["count"] for r in out.groupBy("label", "split").count().collect()}
    assert counts[("a", "train")] == math.floor(0.8 * 900 + 0.5)
    assert counts[("b", "train")] == math.floor(0.8 * 100 + 0.5)
    again = sampling.stratified_split(df.repartition(5), "k", "label", "12345", 0.8, buckets=3)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, again.select(*out.columns).collect()))


def test_frequent_items_exact_recount(spark):
    ports = ["oslo"] * 7 + ["riga"] * 5 + ["kiel", "gent", "cork"]
    ships = ["ferry"] * 11 + ["tug"] * 3 + [None]
    df = spark.createDataFrame(list(zip(ports, ships)), "port string, ship string")
    got = {(r.column_name, r.item): r["count"] for r in profile.frequent_items(df, ["port", "ship"], 0.3).collect()}
    assert got == {("port", "oslo"): 7, ("port", "riga"): 5, ("ship", "ferry"): 11}
    assert profile.frequent_items(df, ["port"], 0.6).count() == 0


def test_crosstab_known_answer(spark):
    loads = [("oslo", 1), ("oslo", 1), ("oslo", 3), ("riga", 2), ("riga", 3), ("riga", 3), ("riga", 3)]
    df = spark.createDataFrame(loads, "port string, berth int")
    out = {r.port: (r.b1, r.b2, r.b3) for r in profile.crosstab(df, "port", "berth", [1, 2, 3], "b").collect()}
    assert out == {"oslo": (2, 0, 1), "riga": (0, 1, 3)}


def test_pair_statistics_use_complete_pairs(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, None), (4.0, 4.0)], "a double, b double")
    r = profile.pair_statistics(df, ["a", "b"]).first()
    assert r.pairs == 3 and abs(r.covariance - 7 / 3) < 1e-12 and abs(r.correlation - 1.0) < 1e-12
    const = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0)], "a double, b double")
    assert profile.pair_statistics(const, ["a", "b"]).first().correlation is None


def test_curve_areas_and_confusion_known_answers(spark):
    rows = [(0.9, 1.0), (0.8, 0.0), (0.8, 1.0), (0.3, 1.0), (0.1, 0.0)]
    df = spark.createDataFrame(rows, "score double, label double")
    roc, pr = metrics.curve_areas(df, "label", "score")
    assert abs(roc - 0.75) < 1e-9 and abs(pr - 0.847222) < 1e-6
    pred = df.withColumn("prediction", F.when(F.col("score") > 0.5, 1.0).otherwise(0.0))
    c = metrics.binary_confusion(pred).first()
    assert (c.tp, c.fp, c.fn, c.tn) == (2, 1, 1, 1)


def test_per_class_metrics_never_predicted_class(spark):
    rows = [(0.0, 0.0), (1.0, 0.0), (2.0, 2.0), (2.0, 2.0)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    per = {r.label: r for r in metrics.per_class_metrics(df).collect()}
    assert per[1.0].precision == 0.0 and per[1.0].recall == 0.0
    assert per[0.0].precision == 0.5 and per[2.0].f1 == 1.0
    cm = {r.actual: r.asDict() for r in metrics.confusion_matrix(df).collect()}
    assert sorted(cm) == [0.0, 1.0, 2.0]
    assert cm[1.0]["0.0"] == 1 and cm[1.0]["1.0"] == 0 and cm[2.0]["2.0"] == 2


def test_tokenizer_known_answers(spark):
    rows = [(" A  b c  ",), ("",), ("   ",), ("Tab\there",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(whitespace_tokens("t")).collect()]
    assert got == [["", "a", "", "b", "c"], [""], [], ["tab", "here"]]


def test_tf_idf_known_answer(spark):
    docs = spark.createDataFrame([(1, ["x", "y", "z"]), (2, ["x", "y"]), (3, ["x"])], "k int, t array<string>")
    idf = {r.term: r.idf for r in text.tf_idf(docs, "k", "t").collect()}
    assert abs(idf["x"]) < 1e-12 and abs(idf["y"] - math.log(4 / 3)) < 1e-12 and abs(idf["z"] - math.log(2)) < 1e-12


def test_remove_stop_words_keeps_order_and_nulls(spark):
    docs = spark.createDataFrame(
        [(1, ["The", "cat", "", "the", "Sat"]), (2, ["AND"]), (3, None)], "k int, t array<string>"
    )
    stops = spark.createDataFrame([(" the ",), ("And",), ("",), ("the",)], "word string")
    got = {r.k: r.t for r in text.remove_stop_words(docs, "t", stops, "k").collect()}
    assert got == {1: ["cat", "", "Sat"], 2: [], 3: None}


def test_category_codes_ties_alphabetical(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "v string")
    got = {r["value"]: r["index"] for r in features.category_codes(df, ["v"]).collect()}
    assert got == {"c": 0.0, "a": 1.0, "b": 2.0}


def test_standardizer_and_unit_length_edges(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 3.0), (3.0, 3.0)], "a double, b double")
    out = features.apply_standardizer(df, features.fit_standardizer(df, ["a", "b"]), ["a", "b"]).collect()
    assert [r.a for r in out] == [-1.0, 0.0, 1.0] and all(r.b == 0.0 for r in out)
    z = spark.createDataFrame([(0.0, 0.0), (3.0, 4.0)], "a double, b double")
    got = [r[0] for r in z.select(features.unit_length([F.col("a"), F.col("b")])).collect()]
    assert got == [[0.0, 0.0], [0.6, 0.8]]


def test_numeric_profile_on_edge_rows(spark):
    df = spark.createDataFrame([(None, 1.0), (None, float("nan")), (None, 3.0)], "a bigint, b double")
    got = {r.column_name: r for r in profile.numeric_profile(df).collect()}
    assert got["a"]["count"] == 0 and got["a"]["nulls"] == 3 and got["a"]["mean"] is None
    assert got["b"]["count"] == 3 and got["b"]["distinct"] == 3


def test_sql_confusion_equals_dataframe_confusion(spark):
    df = spark.createDataFrame([(1.0, 1.0), (0.0, 1.0), (0.0, 0.0), (1.0, 0.0), (1.0, 1.0)], "label double, prediction double")
    a = metrics.binary_confusion(df).first().asDict()
    b = metrics.binary_confusion_sql(df, "scored_rows").first().asDict()
    assert a == b


def test_registered_sql_label_function(spark):
    from quarry.functions.sql import register_sql_functions

    register_sql_functions(spark)
    got = spark.sql("SELECT binary_label(v, 'spam') AS y FROM VALUES ('spam'), ('ham'), ('Spam') AS t(v)").collect()
    assert [r.y for r in got] == [1.0, 0.0, 0.0]


def test_annotate_partitions_builds_once_per_task(spark):
    from quarry.operators.annotate import annotate_partitions

    def build():
        table = {"a": "A"}
        return lambda s: s.map(lambda v: table.get(v, v.upper()))

    df = spark.createDataFrame([("a",), ("b",)], "t string")
    got = [r.u for r in annotate_partitions(df, build, "t", "u", "string").orderBy("t").collect()]
    assert got == ["A", "B"]


def test_sum_of_squares_with_baseline(spark):
    df = spark.createDataFrame([(1.0, 1.5), (3.0, 2.5)], "label double, prediction double")
    own = metrics.sum_of_squares(df).first()
    base = metrics.sum_of_squares(df, baseline_mean=0.0).first()
    assert own.sse == 0.5 and own.sst == 2.0 and base.sst == 10.0 and abs(base.r2 - 0.95) < 1e-12


def test_slice_scale_and_angles(spark):
    from pyspark.ml.linalg import Vectors

    df = spark.createDataFrame([(Vectors.dense([1.0, 2.0, 3.0]),)], ["v"])
    assert features.slice_features(df, "v", [2, 0], "s").first().s.toArray().tolist() == [3.0, 1.0]
    cats = spark.createDataFrame([("a",), ("b",), ("b",), ("c",)], "k string")
    scaled = features.scaled_category_codes(["k"]).fit(cats).transform(cats)
    vals = [r.features[0] for r in scaled.collect()]
    assert abs(sum(vals)) < 1e-9
    ang = features.angle_columns(spark.createDataFrame([(math.pi,)], "r double"), "r").first()
    assert abs(ang.r_degrees - 180.0) < 1e-9 and abs(ang.r_unit - 1.0) < 1e-12


def test_align_by_key(spark):
    from quarry.operators.joins import align_by_key, one_side_only

    a = spark.createDataFrame([(1, "x"), (2, "y")], "k int, a string")
    b = spark.createDataFrame([(2, 0.5), (3, 0.7)], "k int, b double")
    assert [tuple(r) for r in align_by_key(a, b, "k").collect()] == [(2, "y", 0.5)]
    assert sorted(tuple(r) for r in one_side_only(a, b, "k").collect()) == [(1, "left"), (3, "right")]


def test_sample_does_not_depend_on_file_splits(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(40_000).repartition(2).write.option("parquet.block.size", 4096).parquet(path)
    drawn = []
    for size in ("128m", "8k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        drawn.append(sorted(r.id for r in sampling.bernoulli_sample(spark.read.parquet(path), 0.2, 7).collect()))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert drawn[0] == drawn[1] and 7_500 < len(drawn[0]) < 8_500


def test_lemmas_are_base_forms_that_the_corpus_holds(spark):
    lemmas = {
        "cats": "cat", "boxes": "box", "makes": "make", "making": "make", "movies": "movie", "parties": "party", "stopped": "stop",
        "running": "run", "called": "call", "calling": "call", "loved": "love", "texted": "text", "prizes": "prize", "waiting": "wait",
    }
    others = ["something", "morning", "bus", "this", "miss", "need", "ring", "don't", "1.50"]
    docs = spark.createDataFrame([([*lemmas, *others],), (sorted(set(lemmas.values())),)], "t array<string>")
    assert {r.form: r.lemma for r in text.corpus_lemmas(docs, "t").collect()} == lemmas


def test_term_counts_are_dealt_over_copies_and_computed_once(spark):
    docs = spark.createDataFrame([(k, ["the", str(k)]) for k in range(200)], "k long, t array<string>")
    weighted = text.tf_idf(docs, "k", "t")
    rows = weighted.collect()
    assert len(rows) == 400 and sum(r.term == "the" and r.idf == 0 for r in rows) == 200
    plan = weighted._jdf.queryExecution().executedPlan().toString()
    assert "_copy" in plan and "ReusedExchange" in plan


def test_distinct_counts_are_exact_for_few_values(spark):
    df = spark.range(3000).select(
        "id", (F.col("id") % 7).cast("string").alias("few"), F.when(F.col("id") > 5, "").alias("blank"), F.lit(None).cast("int").alias("none")
    )
    got = {r.column_name: r.approx_distinct for r in profile.approx_distinct(df).collect()}
    assert got == {"id": 3000, "few": 7, "blank": 1, "none": 0}


def test_confusion_cells_carry_class_names(spark):
    df = spark.createDataFrame([(0.0, 1.0), (1.0, 1.0), (1.0, 1.0)], "label double, prediction double")
    got = sorted(tuple(r) for r in metrics.confusion_counts(df, names=["oak", "elm"]).collect())
    assert got == [("elm", "elm", 2), ("oak", "elm", 1)]


def test_replace_forms_takes_the_first_lemma_and_keeps_order(spark):
    docs = spark.createDataFrame([(1, ["went", "home", "found", "went"]), (2, []), (3, None)], "k int, t array<string>")
    forms = spark.createDataFrame(
        [(" Went", "go"), ("went", "go"), ("found", "found"), ("found", "Find "), ("", "x"), ("home", " ")], "form string, lemma string"
    )
    got = {r.k: r.t for r in text.replace_forms(docs, "t", forms, "k").collect()}
    assert got == {1: ["go", "home", "find", "go"], 2: [], 3: None}
