"""Life-expectancy lines: positional parsing with a quarantine, and two quantile rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import parse_decimal
from quarry.operators import profile, quantiles
from quarry.sources.tables import read_table
from quarry.sources.writer import publish

FIELDS = 5


def lifespan_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lifespan_lines")


def parse(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed rows, quarantined lines).  Fields are split at every single
    space, so a doubled space makes an empty field and shifts the line."""
    parts = F.split(F.col("line"), " ", -1)
    tagged = raw.withColumn("_parts", parts)
    valid = F.size("_parts") == FIELDS
    parsed = tagged.where(valid).select(
        "line_no",
        F.col("_parts")[0].alias("country"),
        parse_decimal(F.col("_parts")[2]).alias("life_exp"),
        F.col("_parts")[4].alias("region"),
    )
    bad = tagged.where(~valid | F.col("_parts").isNull()).select(
        "line_no", "line", F.lit("field_count").alias("reason")
    )
    return parsed, bad


def lifespan_line_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Parsed lines, with the quarantine and a profile of the parsed columns written beside them."""
    return publish(spark, "lifespan_line_ingest", ingest_report(spark, root), "parsed")


def ingest_report(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    parsed, bad = parse(lifespan_lines(spark, root))
    return {"parsed": parsed, "quarantine": bad, "profile": profile.numeric_profile(parsed, ["life_exp"])}


PROBS = [0.0, 0.1, 0.2, 0.25, 0.3, 0.5, 0.75, 0.8, 1.0]


def lifespan_quantile_report(spark: SparkSession, root: str) -> DataFrame:
    """Rank-based (ceil(p*n)) and position-based (floor(p*n), 0-based) quantiles."""
    parsed, _ = parse(lifespan_lines(spark, root))
    ranges = quantiles.value_rank_ranges(parsed.select("life_exp"), "life_exp")
    by_rank = quantiles.values_at_ranks(ranges, "life_exp", PROBS, rule="rank").select(
        "p", F.col("value").alias("rank_value")
    )
    by_position = quantiles.values_at_ranks(ranges, "life_exp", PROBS, rule="position").select(
        "p", F.col("value").alias("positional_value")
    )
    report = {
        "quantiles": by_rank.join(by_position, "p", "full_outer").select("p", "rank_value", "positional_value"),
        "profile": profile.numeric_profile(parsed, ["life_exp"]),
    }
    return publish(spark, "lifespan_quantile_report", report, "quantiles")


# Reference SQL (DuckDB dialect) over a view named ``lifespan_lines``.
_PARSED = """SELECT line_no, s[1] AS country,
  CASE WHEN regexp_matches(regexp_replace(s[3], '^\\s+|\\s+$', '', 'g'), '^[+-]?[0-9]+(\\.[0-9]+)?$')
       THEN TRY_CAST(regexp_replace(s[3], '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS life_exp,
  s[5] AS region
FROM (SELECT line_no, string_split(line, ' ') AS s FROM lifespan_lines) WHERE len(s) = 5"""

PARSED_LIFESPAN_SQL = _PARSED

LIFESPAN_QUANTILES_SQL = f"""
WITH v AS (SELECT life_exp AS x FROM ({_PARSED}) WHERE life_exp IS NOT NULL),
s AS (SELECT x, row_number() OVER (ORDER BY x) AS r, count(*) OVER () AS n FROM v),
p AS (SELECT unnest([0.0, 0.1, 0.2, 0.25, 0.3, 0.5, 0.75, 0.8, 1.0]) AS p),
t AS (SELECT p, n, greatest(1, CAST(ceil(CAST(p AS DECIMAL(20,10)) * n) AS BIGINT)) AS rr,
             CASE WHEN p = 1.0 THEN n ELSE CAST(floor(CAST(p AS DECIMAL(20,10)) * n) AS BIGINT) + 1 END AS pr
      FROM p, (SELECT DISTINCT n FROM s))
SELECT CAST(t.p AS DOUBLE) AS p, a.x AS rank_value, b.x AS positional_value
FROM t JOIN s a ON a.r = t.rr JOIN s b ON b.r = t.pr
"""
