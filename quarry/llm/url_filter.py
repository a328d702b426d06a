"""URL filter: host and path rules, and a character model for addresses no rule covers.

Addresses that rules accept and reject train two Markov models over
characters. Each mixes contexts of two, one and no characters, trusting the
longer one the more often it was seen. An address without a rule is judged by
the difference of its two log-likelihoods, divided by its length, against the
threshold that best separates the addresses with a rule.

Everything is column expressions, joins and aggregates. The models are tables
with one row per possible character triple, so their size never changes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.sources.tables import read_table

#: The first character stands before an address, the second for all others.
ALPHABET = " _abcdefghijklmnopqrstuvwxyz0123456789./-"
SIZE = len(ALPHABET)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Host and path prefix to verdict; a rule covers the host and all its subdomains.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, lower-cased; empty for null and for text without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, _ADDRESS, 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The path without query and fragment; empty where :func:`url_host` finds no address."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits, or null."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: (len(rule), rule)):
        domain, slash, prefix = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + prefix)
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def _triples(url: Column) -> Column:
    """Numbers of all character triples of host and path, the first two padded."""
    plain = F.regexp_replace(F.translate(F.concat(url_host(url), url_path(url)), UPPER, LOWER), r"(?s)[^a-z0-9./-]", "_")
    padded = F.concat(F.lit("  "), plain)
    place = lambda at: F.call_function("locate", F.substring(padded, at, F.lit(1)), F.lit(ALPHABET)) - 1
    numbers = lambda at: place(at) * SIZE * SIZE + place(at + 1) * SIZE + place(at + 2)
    return F.when(F.length(plain) > 0, F.transform(F.sequence(F.lit(1), F.length(plain)), numbers))


def _log_chances(triples: DataFrame, count: str) -> DataFrame:
    """Log-probability of the last character of each triple after the first two."""

    def level(below: DataFrame | None, keep: int) -> DataFrame:
        """Chances given the last ``keep - 1`` characters before; ``gram`` is numbered by its last ``keep``."""
        grams = triples.groupBy((F.col("gram") % SIZE**keep).alias("gram")).agg(F.sum(count).alias("seen"))
        context = Window.partitionBy((F.col("gram") / SIZE).cast("bigint"))
        grams = grams.withColumns({
            "total": F.sum("seen").over(context),
            "kinds": F.sum((F.col("seen") > 0).cast("bigint")).over(context),
        })
        if below is None:
            return grams.select("gram", ((F.col("seen") + 1) / (F.col("total") + SIZE)).alias("chance"))
        shorter = below.withColumnsRenamed({"gram": "last", "chance": "lower"})
        mixed = (F.col("seen") + F.col("kinds") * F.col("lower")) / (F.col("total") + F.col("kinds"))
        return (
            grams.withColumn("last", F.col("gram") % SIZE ** (keep - 1))
            .join(F.broadcast(shorter), "last")
            .select("gram", F.when(F.col("total") > 0, mixed).otherwise(F.col("lower")).alias("chance"))
        )

    out = None
    for keep in (1, 2, 3):
        out = level(out, keep)
    return out.select("gram", F.log("chance").alias(count))


def fit_character_models(labelled: DataFrame, url: str = "url", accepted: str = "accepted") -> DataFrame:
    """Log-likelihood difference of every character triple between accepted and rejected addresses."""
    spark = labelled.sparkSession
    counts = (
        labelled.select(accepted, F.explode(_triples(F.col(url))).alias("gram"))
        .groupBy("gram")
        .agg(F.count_if(F.col(accepted)).alias("good"), F.count_if(~F.col(accepted)).alias("bad"))
    )
    every = spark.range(SIZE**3).withColumnRenamed("id", "gram").join(counts, "gram", "left").fillna(0)
    good, bad = _log_chances(every, "good"), _log_chances(every, "bad")
    return good.join(bad, "gram").select("gram", (F.col("good") - F.col("bad")).alias("difference"))


def score_urls(urls: DataFrame, model: DataFrame, url: str = "url") -> DataFrame:
    """Add ``url_score``, the mean difference over an address; null where there is no address."""
    columns = [column for column in urls.columns if column != "url_score"]
    row = "_".join(["row", *columns])  # longer than any column, so it cannot clash
    numbered = urls.select(*(F.col(f"`{column}`") for column in columns), F.monotonically_increasing_id().alias(row))
    spread = numbered.select("*", F.explode_outer(_triples(F.col(url))).alias(f"{row}_gram"))
    model = model.withColumnsRenamed({"gram": f"{row}_known", "difference": f"{row}_difference"})
    return (
        spread.join(F.broadcast(model), F.col(f"`{row}_gram`") == F.col(f"`{row}_known`"), "left")
        .groupBy(f"`{row}`")
        .agg(*(F.first(f"`{column}`").alias(column) for column in columns), F.avg(f"`{row}_difference`").alias("url_score"))
        .drop(row)
    )


def calibrate(scored: DataFrame, accepted: str = "accepted", steps: int = 100) -> float:
    """The score, in steps of ``1 / steps``, that best separates accepted from rejected addresses."""
    bins = scored.filter("url_score IS NOT NULL").groupBy(F.floor(F.col("url_score") * steps).alias("bin")).agg(
        F.count_if(F.col(accepted)).alias("good"), F.count_if(~F.col(accepted)).alias("bad")
    )
    below = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy()
    gain = F.sum("bad").over(below) / F.greatest(F.sum("bad").over(whole), F.lit(1)) - F.sum("good").over(below) / F.greatest(
        F.sum("good").over(whole), F.lit(1)
    )
    best = bins.select("bin", gain.alias("gain")).orderBy(F.desc("gain"), "bin").first()
    return (best.bin + 1) / steps if best else 0.0


def filter_urls(pages: DataFrame, rules: Mapping[str, str] = RULES, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``url_score`` and ``verdict`` (``allow`` or ``block``) to every row.

    A rule decides where one fits, the longest first. Other addresses are
    allowed if they score at least the calibrated threshold. Null urls and
    text without ``://`` are allowed, since nothing speaks against them.
    Existing columns of these names are replaced.
    """
    host, path = url_host(F.col(url)), url_path(F.col(url))
    pages = pages.withColumns({"host": host, "path": path, "rule": matching_rule(host, path, rules)})
    blocked = [rule for rule, verdict in rules.items() if verdict == "block"]
    labelled = pages.filter("rule IS NOT NULL").select(url, (~F.col("rule").isin(blocked)).alias("accepted"))
    model = fit_character_models(labelled, url)
    threshold = calibrate(score_urls(labelled, model, url))
    own = F.when(F.col("rule").isin(blocked), "block").when(F.col("rule").isNotNull(), "allow")
    judged = F.when(F.col("url_score") < threshold, "block").otherwise("allow")
    return score_urls(pages, model, url).withColumn("verdict", F.coalesce(own, judged))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to crawl each page's address."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict", "url_score")
