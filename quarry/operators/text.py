"""Text features as distributed joins and aggregates.

Term statistics (document frequency, vocabularies, class counts) are
grouped by term, so the work spreads over the vocabulary; per-document
counts are grouped by document.  Very common terms are hot keys when their
statistics are joined back; ``join_by_term`` spreads them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.parsing import strip_space

#: A power of two.
TERM_COPIES = 32


def join_by_term(df: DataFrame, terms: DataFrame, term: str, key: str, how: str = "inner") -> DataFrame:
    """Join rows of (``key``, ``term``) with a table that has one row per term.

    Each row of that table is copied, and documents are dealt over the copies
    by a hash of their key, so a word found in every document is spread over
    many tasks.  Vocabularies grow far slower than texts, so the copies stay small.
    """
    copies = terms.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(TERM_COPIES - 1))))
    dealt = df.withColumn("_copy", F.xxhash64(key).bitwiseAND(F.lit(TERM_COPIES - 1)).cast("int"))
    return dealt.join(copies, [term, "_copy"], how).drop("_copy")


def stop_list(stop_words: DataFrame, column: str = "word") -> DataFrame:
    """Distinct lower-cased, trimmed, non-blank stop words in a ``word`` column."""
    w = F.lower(strip_space(F.col(column)))
    return stop_words.select(w.alias("word")).where(F.col("word") != "").distinct()


def remove_stop_words(df: DataFrame, tokens: str, stop_words: DataFrame, key: str) -> DataFrame:
    """Drop tokens equal to a stop word ignoring case; order and repeats of the rest kept.

    Tokens are exploded with their positions, anti-joined with the list and
    regrouped by ``key``, which must be unique.  A null token list stays null;
    one with nothing left becomes empty.
    """
    exploded = df.select(key, F.posexplode(tokens).alias("_pos", "_tok"))
    kept = exploded.join(stop_list(stop_words), F.lower(F.col("_tok")) == F.col("word"), "left_anti")
    rebuilt = kept.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("_pos", "_tok"))).alias("_kept"))
    left = F.coalesce(F.transform("_kept", lambda s: s["_tok"]), F.array().cast("array<string>"))
    return (
        df.join(rebuilt, key, "left")
        .withColumn(tokens, F.when(F.col(tokens).isNotNull(), left))
        .drop("_kept")
    )


def replace_forms(df: DataFrame, tokens: str, forms: DataFrame, key: str) -> DataFrame:
    """Replace tokens by their ``lemma`` in a table of word ``form`` and ``lemma``.

    Case and outer spaces of both are ignored, and so are blank entries.  Of
    several lemmas the alphabetically first counts; a token without one stays.
    ``key`` must be unique.  Null and empty token lists stay as they are.
    """
    plain = forms.select(F.lower(strip_space(F.col("form"))).alias("_tok"), F.lower(strip_space(F.col("lemma"))).alias("_lemma"))
    lemmas = plain.where("_tok <> '' AND _lemma <> ''").groupBy("_tok").agg(F.min("_lemma").alias("_lemma"))
    replaced = (
        join_by_term(df.select(key, F.posexplode(tokens).alias("_pos", "_tok")), lemmas, "_tok", key, "left")
        .groupBy(key)
        .agg(F.array_sort(F.collect_list(F.struct("_pos", F.coalesce("_lemma", "_tok").alias("_tok")))).alias("_new"))
    )
    return (
        df.join(replaced, key, "left")
        .withColumn(tokens, F.coalesce(F.transform("_new", lambda s: s["_tok"]), F.col(tokens)))
        .drop("_new")
    )


def term_counts(df: DataFrame, key: str, tokens: str) -> DataFrame:
    """(key, term, tf) -- occurrences of each term per document."""
    return (
        df.select(key, F.explode(tokens).alias("term"))
        .groupBy(key, "term")
        .agg(F.count(F.lit(1)).cast("double").alias("tf"))
    )


def tf_idf(df: DataFrame, key: str, tokens: str) -> DataFrame:
    """(key, term, tf, idf, tfidf) with idf = ln((N + 1) / (df + 1)), no normalisation.

    N counts every document in ``df`` (also those without terms).
    """
    tf = term_counts(df, key, tokens)
    n_docs = df.agg(F.count(F.lit(1)).alias("_N"))
    # Reads ``tf`` so that both uses of the counts are the same plan and run once.
    dfreq = tf.groupBy("term").agg(F.count_if(F.col("tf") > 0).alias("_df"))
    idf = dfreq.crossJoin(F.broadcast(n_docs)).select(
        "term", F.log((F.col("_N") + 1) / (F.col("_df") + 1)).alias("idf")
    )
    return join_by_term(tf, idf, "term", key).select(key, "term", "tf", "idf", (F.col("tf") * F.col("idf")).alias("tfidf"))


def hashed_counts(df: DataFrame, key: str, tokens: str, buckets: int) -> DataFrame:
    """(key, bucket, count): tokens counted into ``buckets`` hash buckets.

    The bucket is ``pmod(murmur3(token), buckets)`` -- a function of the
    token text alone, identical in every row, partition and run.
    """
    return (
        df.select(key, F.explode(tokens).alias("_t"))
        .select(key, F.pmod(F.hash("_t"), F.lit(buckets)).cast("int").alias("bucket"))
        .groupBy(key, "bucket")
        .agg(F.count(F.lit(1)).cast("double").alias("count"))
    )


def top_vocabulary(tf: DataFrame, key: str, min_docs: int, size: int) -> DataFrame:
    """(term, term_index): terms in at least ``min_docs`` documents, by total
    occurrences descending then term; the first ``size`` numbered from 0.

    The top-``size`` selection is a per-partition top-k merged once; the
    result is bounded by ``size`` rows and safe to broadcast.
    """
    stats = tf.groupBy("term").agg(F.sum("tf").alias("_total"), F.count(F.lit(1)).alias("_docs"))
    order = [F.col("_total").desc(), F.col("term").asc()]
    top = stats.where(F.col("_docs") >= min_docs).orderBy(*order).limit(size)
    return top.select("term", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("term_index"))


def vocabulary_counts(tf: DataFrame, vocab: DataFrame, key: str) -> DataFrame:
    """(key, term, term_index, count) for terms of a bounded vocabulary."""
    return tf.join(F.broadcast(vocab), "term").select(
        key, "term", "term_index", F.col("tf").cast("bigint").alias("count")
    )


def _drop(t: Column, k: int) -> Column:
    """``t`` without its last ``k`` characters."""
    return t.substr(F.lit(1), F.length(t) - F.lit(k))


def _undouble(t: Column) -> Column:
    """'runn' -> 'run': undo consonant doubling left by stripping a suffix."""
    return F.when(t.rlike("([bdgmnprt])\\1$"), _drop(t, 1)).otherwise(t)


def base_forms(word: Column) -> Column:
    """What a lower-case English word may be inflected from, judged by its ending; empty if it has none."""
    cut = lambda size, end="": F.concat(_drop(word, size), F.lit(end))
    stems = lambda size: F.array(cut(size), cut(size, "e"), _undouble(cut(size)))
    longer = lambda size: F.length(word) > size
    return (
        F.when(word.rlike("[^\\p{L}]"), F.array().cast("array<string>"))
        .when(longer(4) & word.endswith("ies"), F.array(cut(3, "y"), cut(1)))
        .when(longer(3) & word.endswith("es"), F.array(cut(1), cut(2)))
        .when(longer(3) & word.endswith("s") & ~word.rlike("(ss|us|is)$"), F.array(cut(1)))
        .when(longer(5) & word.endswith("ing"), stems(3))
        .when(longer(4) & word.endswith("ed") & ~word.endswith("eed"), stems(2))
        .otherwise(F.array().cast("array<string>"))
    )


def corpus_lemmas(df: DataFrame, tokens: str) -> DataFrame:
    """(form, lemma) of inflected words whose base form the corpus holds as well.

    Of several base forms the most frequent counts.  So 'making' becomes
    'make', not 'mak', and 'something' has no row.
    """
    words = df.select(F.explode(tokens).alias("form")).groupBy("form").agg(F.count(F.lit(1)).alias("seen"))
    known = words.select(F.col("form").alias("lemma"), "seen")
    proposed = words.select("form", F.explode(base_forms(F.col("form"))).alias("lemma"))
    return proposed.join(known, "lemma").groupBy("form").agg(F.max_by("lemma", F.struct("seen", "lemma")).alias("lemma"))
