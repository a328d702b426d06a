"""Flight records: typing raw text columns, delay statistics and a delay classifier.

Raw flight records carry numbers as text with 'NA' for unknown values.
``typed_flights`` turns them into integers once; every job below starts
from that typed view, so the parsing rules live in one place.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, OneVsRest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import parse_int, strip_space
from quarry.operators import features, intervals, metrics, models, profile, quantiles, sampling
from quarry.operators.drift import distribution_shift
from quarry.operators.joins import label_presence
from quarry.sources.tables import read_table
from quarry.sources.writer import persist_outputs, publish

# Columns stored as text that hold integers ('NA' when unknown).
TEXT_INT_COLUMNS = [
    "DepTime",
    "ArrTime",
    "ActualElapsedTime",
    "AirTime",
    "ArrDelay",
    "DepDelay",
    "TaxiIn",
    "TaxiOut",
    "CarrierDelay",
    "WeatherDelay",
    "NASDelay",
    "SecurityDelay",
    "LateAircraftDelay",
]

HUB_AIRPORT = "HBX"
DELAY_THRESHOLD = 15


def flights(spark: SparkSession, root: str) -> DataFrame:
    """Raw flight records."""
    return read_table(spark, root, "flights")


def typed_flights(raw: DataFrame) -> DataFrame:
    """Integer columns parsed from text (null unless the trimmed text is an
    integer), other columns as they are, plus ``flight_date``."""
    cols = [parse_int(c).alias(c) if c in TEXT_INT_COLUMNS else F.col(c) for c in raw.columns]
    date_text = F.format_string("%04d-%02d-%02d", F.col("Year"), F.col("Month"), F.col("DayofMonth"))
    return raw.select(*cols, F.try_to_date(date_text, "yyyy-MM-dd").alias("flight_date"))


def unparsable_counts(raw: DataFrame) -> DataFrame:
    """Per text column: values that are present but not an integer."""
    aggs = [
        F.count_if(F.col(c).isNotNull() & parse_int(c).isNull()).alias(c) for c in TEXT_INT_COLUMNS
    ]
    na = [F.count_if(strip_space(c) == "NA").alias(f"{c}__na") for c in TEXT_INT_COLUMNS]
    wide = raw.agg(*aggs, *na)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(c).alias("unparsable"),
            F.col(f"{c}__na").alias("marked_na"),
        )
        for c in TEXT_INT_COLUMNS
    ]
    return wide.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def flight_record_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Type raw flight records and write the typed table (plus a parse report)."""
    raw = flights(spark, root)
    out = persist_outputs(
        spark,
        "flight_record_ingest",
        {"typed": typed_flights(raw), "unparsable": unparsable_counts(raw)},
    )
    return out["typed"]


def delay_flag(delay: str = "ArrDelay", threshold: int = DELAY_THRESHOLD):
    """1.0 when the delay is strictly above the threshold, 0.0 otherwise, null when unknown."""
    d = F.col(delay)
    return F.when(d > threshold, 1.0).when(d.isNotNull(), 0.0).cast("double")


def binarize(spark: SparkSession, root: str) -> DataFrame:
    """Flag each record as delayed when its arrival delay exceeds 15 minutes."""
    typed = typed_flights(flights(spark, root))
    return typed.select(
        "Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum", "Origin", "Dest", "ArrDelay",
        delay_flag().alias("delayed"),
    )


def filter_rows(spark: SparkSession, root: str) -> DataFrame:
    """Completed flights leaving the hub with a known tail number."""
    f = flights(spark, root)
    return f.where(
        (F.col("Cancelled") == 0)
        & (F.col("Diverted") == 0)
        & (F.col("Origin") == HUB_AIRPORT)
        & F.col("TailNum").isNotNull()
    )


def global_aggregates(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, min, max and sum of arrival and departure delay."""
    typed = typed_flights(flights(spark, root)).select("ArrDelay", "DepDelay")
    aggs = [F.count(F.lit(1)).alias("rows")]
    for m in ("ArrDelay", "DepDelay"):
        aggs += [
            F.count(m).alias(f"{m}_count"),
            F.avg(m).alias(f"{m}_mean"),
            F.min(m).cast("bigint").alias(f"{m}_min"),
            F.max(m).cast("bigint").alias(f"{m}_max"),
            F.sum(m).cast("bigint").alias(f"{m}_sum"),
        ]
    wide = typed.agg(*aggs)
    rows = [
        F.struct(
            F.lit(m).alias("measure"),
            F.col("rows"),
            F.col(f"{m}_count").alias("count"),
            F.col(f"{m}_mean").alias("mean"),
            F.col(f"{m}_min").alias("min"),
            F.col(f"{m}_max").alias("max"),
            F.col(f"{m}_sum").alias("sum"),
        )
        for m in ("ArrDelay", "DepDelay")
    ]
    return wide.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


QUANTILE_PROBS = [0.0, 0.1, 0.2, 0.25, 0.3, 0.5, 0.75, 0.8, 1.0]


def exact_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact arrival-delay quantiles at nine probabilities (rank max(1, ceil(p*n)))."""
    typed = typed_flights(flights(spark, root)).select("ArrDelay")
    ranges = quantiles.value_rank_ranges(typed, "ArrDelay")
    found = quantiles.values_at_ranks(ranges, "ArrDelay", QUANTILE_PROBS)
    return found.select("p", "n", F.col("value").cast("int").alias("value"))


WEEKDAYS = [1, 2, 3, 4, 5, 6, 7]


def crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Records by carrier (rows) and day of week (dow_1 .. dow_7)."""
    return profile.crosstab(flights(spark, root), "UniqueCarrier", "DayOfWeek", WEEKDAYS, "dow_")


def frequent_items(spark: SparkSession, root: str) -> DataFrame:
    """Airports and carriers holding more than 9% of records each."""
    return profile.frequent_items(flights(spark, root), ["Origin", "Dest", "UniqueCarrier"], 0.09)


def approx_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct counts of every column (exact for small ones)."""
    return profile.approx_distinct(flights(spark, root))


SAMPLE_SEED = 20240101


def bernoulli_sample(spark: SparkSession, root: str) -> DataFrame:
    """A seeded 20% sample of records, each kept independently."""
    return sampling.bernoulli_sample(flights(spark, root), 0.2, SAMPLE_SEED)


# Delay classifier: calendar, route and carrier codes plus schedule numbers.
CATEGORICAL = ["Month", "DayofMonth", "DayOfWeek", "UniqueCarrier", "Origin", "Dest", "Diverted", "Cancelled"]
NUMERIC = ["CRSDepTime", "CRSArrTime", "ActualElapsedTime", "CRSElapsedTime", "DepDelay", "Distance"]
CLASSIFIER_SEED = "9999999999"


def delay_classifier_report(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Fit the delay classifier and return its reports.

    Keys: ``summary`` (the one-row result), ``one_side_labels`` (labels seen
    on one side only), ``profile`` (eleven statistics of the typed numeric
    input) and ``confusion`` (actual rows, predicted columns).
    """
    typed = typed_flights(split_records(flights(spark, root)))
    records = models.keep_for_fits(
        typed.where(F.col("ArrDelay").isNotNull()).select("split", *CATEGORICAL, *NUMERIC, delay_flag().alias("label"))
    )
    train, test = (records.where(F.col("split") == side).drop("split") for side in ("train", "test"))
    indexers = [features.category_indexer(CATEGORICAL, "skip")]
    assembler = VectorAssembler(
        inputCols=[f"{c}Indexed" for c in CATEGORICAL] + NUMERIC, outputCol="features", handleInvalid="skip"
    )
    lr = LogisticRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8)
    model = Pipeline(stages=[*indexers, assembler, OneVsRest(classifier=lr, parallelism=2)]).fit(train)
    scored = model.transform(test).select("label", "prediction").cache()
    quality = metrics.multiclass_summary(scored)
    train_labels = train.select("label").distinct()
    test_labels = test.select("label").distinct()
    counts = train_labels.agg(F.count(F.lit(1)).alias("train_labels")).crossJoin(
        test_labels.agg(F.count(F.lit(1)).alias("test_labels"))
    ).crossJoin(train_labels.join(test_labels, "label").agg(F.count(F.lit(1)).alias("shared_labels")))
    summary = counts.crossJoin(quality).select(
        "train_labels", "test_labels", "shared_labels", "test_rows", "accuracy", "weighted_precision", "weighted_recall"
    )
    presence = label_presence(train, test, "label", "train", "test")
    return {
        "summary": summary,
        "one_side_labels": presence.where(F.col("side") != "both"),
        "profile": profile.numeric_profile(typed, profile.numeric_columns(typed)),
        "confusion": metrics.confusion_counts(scored),
        "model": model,
        "cached": [records, scored],
    }


def split_records(raw: DataFrame) -> DataFrame:
    """Raw records with ``split``, 70/30 by a hash of the whole record as stored.

    Records have no key. Exact repeats land on the same side, so no copy of a
    training record is ever tested on.
    """
    record = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in raw.columns])
    return sampling.hash_split(raw.withColumn("_record", record), "_record", CLASSIFIER_SEED).drop("_record")


def flight_delay_label_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Arrival delays, taken as classes, found on only one side of the delay classifier's split.

    A classifier can neither learn nor be tested on such a class.
    """
    delays = split_records(flights(spark, root)).select("split", parse_int("ArrDelay").alias("arr_delay"))
    sides = delays.where("arr_delay IS NOT NULL").groupBy("arr_delay").agg(
        F.min("split").alias("side"), F.max("split").alias("other"), F.count(F.lit(1)).alias("records")
    )
    return sides.where("side = other").drop("other")


def flight_delay_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Penalised one-vs-rest logistic delay classifier, held-out quality."""
    return publish(spark, "flight_delay_classifier", delay_classifier_report(spark, root), "summary")


def flight_year_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each input of the delay classifier has moved since the first year, to decide when to refit it."""
    return distribution_shift(typed_flights(flights(spark, root)), "Year", NUMERIC, CATEGORICAL)


def flights_in_air(spark: SparkSession, root: str) -> DataFrame:
    """The most flights that each carrier has in the air at once on each day, and the first minute with that number.

    Repeated records count once. A flight takes off at its scheduled departure
    plus delay and taxi time; flights with an unknown time are left out.
    """
    flown = typed_flights(flights(spark, root)).distinct().filter("AirTime > 0")
    scheduled = F.unix_date("flight_date") * 1440 + F.expr("CRSDepTime div 100 * 60 + CRSDepTime % 100")
    takeoff = flown.select("UniqueCarrier", "AirTime", (scheduled + F.col("DepDelay") + F.col("TaxiOut")).alias("takeoff"))
    timed = takeoff.withColumn("landing", F.col("takeoff") + F.col("AirTime"))
    busiest = intervals.busiest_per_period(timed, "UniqueCarrier", "takeoff", "landing", 1440)
    day = F.date_from_unix_date(F.col("period").cast("int"))
    minute = F.col("first_at") % 1440
    first_at = F.make_timestamp_ntz(F.year(day), F.month(day), F.day(day), F.floor(minute / 60), minute % 60, F.lit(0))
    return busiest.select("UniqueCarrier", day.alias("day"), F.col("most").alias("most_in_air"), first_at.alias("first_at"))


# Reference SQL (DuckDB dialect) over a view named ``flights``; each states
# what the job of the same name returns, for independent checking.
_INT_TEXT = (
    "CASE WHEN regexp_matches(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '^-?[0-9]+$') "
    "THEN TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS INTEGER) END"
)

GLOBAL_DELAY_AGGREGATES_SQL = f"""
WITH t AS (SELECT {_INT_TEXT.format(c='ArrDelay')} AS a, {_INT_TEXT.format(c='DepDelay')} AS d FROM flights)
SELECT 'ArrDelay' AS measure, count(*) AS rows, count(a) AS count, avg(a) AS mean,
       CAST(min(a) AS BIGINT) AS min, CAST(max(a) AS BIGINT) AS max, CAST(sum(a) AS BIGINT) AS sum FROM t
UNION ALL
SELECT 'DepDelay', count(*), count(d), avg(d), CAST(min(d) AS BIGINT), CAST(max(d) AS BIGINT),
       CAST(sum(d) AS BIGINT) FROM t
"""

ARRIVAL_DELAY_QUANTILES_SQL = f"""
WITH v AS (SELECT {_INT_TEXT.format(c='ArrDelay')} AS x FROM flights),
s AS (SELECT x, row_number() OVER (ORDER BY x) AS r, count(*) OVER () AS n FROM v WHERE x IS NOT NULL),
p AS (SELECT unnest([0.0, 0.1, 0.2, 0.25, 0.3, 0.5, 0.75, 0.8, 1.0]) AS p)
SELECT CAST(p.p AS DOUBLE) AS p, s.n AS n, s.x AS value
FROM p JOIN s ON s.r = greatest(1, CAST(ceil(CAST(p.p AS DECIMAL(20,10)) * s.n) AS BIGINT))
"""

CARRIER_WEEKDAY_CROSSTAB_SQL = """
SELECT UniqueCarrier,
  count(*) FILTER (WHERE DayOfWeek = 1) AS dow_1, count(*) FILTER (WHERE DayOfWeek = 2) AS dow_2,
  count(*) FILTER (WHERE DayOfWeek = 3) AS dow_3, count(*) FILTER (WHERE DayOfWeek = 4) AS dow_4,
  count(*) FILTER (WHERE DayOfWeek = 5) AS dow_5, count(*) FILTER (WHERE DayOfWeek = 6) AS dow_6,
  count(*) FILTER (WHERE DayOfWeek = 7) AS dow_7
FROM flights GROUP BY UniqueCarrier
"""

FREQUENT_AIRPORTS_CARRIERS_SQL = """
WITH n AS (SELECT count(*) AS rows FROM flights),
l AS (SELECT 'Origin' AS column_name, Origin AS item FROM flights
      UNION ALL SELECT 'Dest', Dest FROM flights
      UNION ALL SELECT 'UniqueCarrier', UniqueCarrier FROM flights),
c AS (SELECT column_name, item, count(*) AS count FROM l WHERE item IS NOT NULL GROUP BY ALL)
SELECT column_name, item, count, count / rows AS share FROM c, n WHERE count > 0.09 * rows
"""

HUB_FLIGHTS_SQL = """
SELECT * FROM flights
WHERE Cancelled = 0 AND Diverted = 0 AND Origin = 'HBX' AND TailNum IS NOT NULL
"""

DELAY_FLAGS_SQL = f"""
WITH t AS (SELECT Year, Month, DayofMonth, UniqueCarrier, FlightNum, Origin, Dest,
                  {_INT_TEXT.format(c='ArrDelay')} AS ArrDelay FROM flights)
SELECT *, CASE WHEN ArrDelay > 15 THEN 1.0 WHEN ArrDelay IS NOT NULL THEN 0.0 END::DOUBLE AS delayed FROM t
"""

TYPED_FLIGHTS_SQL = "SELECT " + ", ".join(
    f"{_INT_TEXT.format(c=c)} AS {c}" if c in TEXT_INT_COLUMNS else c
    for c in [
        "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime", "ArrTime", "CRSArrTime",
        "UniqueCarrier", "FlightNum", "TailNum", "ActualElapsedTime", "CRSElapsedTime", "AirTime",
        "ArrDelay", "DepDelay", "Origin", "Dest", "Distance", "TaxiIn", "TaxiOut", "Cancelled",
        "CancellationCode", "Diverted", "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay",
        "LateAircraftDelay",
    ]
) + ", make_date(Year, Month, DayofMonth) AS flight_date FROM flights"

FLIGHTS_IN_AIR_SQL = f"""
WITH f AS (
  SELECT DISTINCT * REPLACE ({", ".join(f"{_INT_TEXT.format(c=c)} AS {c}" for c in TEXT_INT_COLUMNS)}) FROM flights
),
timed AS (
  SELECT UniqueCarrier, AirTime, TRY_CAST(format('{{:04d}}-{{:02d}}-{{:02d}}', Year, Month, DayofMonth) AS TIMESTAMP)
    + to_minutes(CRSDepTime // 100 * 60 + CRSDepTime % 100 + DepDelay + TaxiOut) AS takeoff
  FROM f WHERE AirTime > 0
),
spans AS (SELECT UniqueCarrier, takeoff, takeoff + to_minutes(AirTime) AS landing FROM timed WHERE takeoff IS NOT NULL),
moments AS (
  SELECT UniqueCarrier, takeoff AS moment FROM spans
  UNION SELECT UniqueCarrier, unnest(generate_series(date_trunc('day', takeoff) + INTERVAL 1 DAY, landing - INTERVAL 1 MINUTE, INTERVAL 1 DAY)) FROM spans
),
counts AS (
  SELECT m.UniqueCarrier, m.moment, count(*) AS flying FROM moments m JOIN spans s
    ON s.UniqueCarrier = m.UniqueCarrier AND s.takeoff <= m.moment AND m.moment < s.landing GROUP BY ALL
)
SELECT UniqueCarrier, CAST(moment AS DATE) AS day, max(flying) AS most_in_air, arg_min(moment, (-flying, moment)) AS first_at
FROM counts GROUP BY ALL
"""

INPUT_DRIFT_SQL = f"""
WITH v AS (
  {" UNION ALL ".join(
    [f"SELECT Year, '{c}' AS feature, CAST({c} AS VARCHAR) AS t, NULL::DOUBLE AS x FROM flights" for c in CATEGORICAL]
    + [f"SELECT Year, '{c}', NULL, {_INT_TEXT.format(c=f'CAST({c} AS VARCHAR)')} FROM flights" for c in NUMERIC])}),
years AS (SELECT DISTINCT Year AS y, (SELECT min(Year) FROM flights) AS first FROM flights),
n AS (
  SELECT feature, y, t, x, count(*) FILTER (WHERE Year = y) AS n, count(*) FILTER (WHERE Year = first) AS b
  FROM v, years WHERE y > first AND (t IS NOT NULL OR x IS NOT NULL) GROUP BY ALL),
r AS (
  SELECT *, sum(n) OVER u AS up_n, sum(b) OVER u AS up_b, sum(n) OVER a AS all_n, sum(b) OVER a AS all_b FROM n
  WINDOW u AS (PARTITION BY feature, y ORDER BY x), a AS (PARTITION BY feature, y))
SELECT feature, y AS Year, CAST(sum(b) AS BIGINT) AS base_records, CAST(sum(n) AS BIGINT) AS year_records,
       CASE WHEN count(x) > 0 THEN max(abs(up_n / all_n - up_b / all_b)) ELSE sum(abs(n / all_n - b / all_b)) / 2 END AS shift
FROM r GROUP BY feature, y
"""
