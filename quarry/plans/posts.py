"""Tagged programming posts: text cleaning, vocabularies, term weights and a tag model."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, OneVsRest
from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import text as tx
from quarry.operators import metrics, profile, sampling, text
from quarry.sources.tables import read_table
from quarry.sources.writer import persist_outputs, publish


def tagged_posts(spark: SparkSession, root: str) -> DataFrame:
    """Tagged posts."""
    return read_table(spark, root, "tagged_posts")


def post_text_clean(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased posts without URLs, non-alphanumerics, numbers and short words."""
    return tagged_posts(spark, root).select("post_id", tx.clean_words("post").alias("clean_post"))


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Posts that have both their text and their tag."""
    return tagged_posts(spark, root).na.drop("any", subset=["post", "tags"])


def post_terms(spark: SparkSession, root: str) -> DataFrame:
    """(post_id, terms) of non-null posts: cleaned text split at spaces."""
    posts = tagged_posts(spark, root).where(F.col("post").isNotNull())
    return posts.select("post_id", tx.split_words(tx.clean_words("post")).alias("terms"))


VOCAB_SIZE = 10000
MIN_POSTS = 5


def count_vectorize(spark: SparkSession, root: str) -> DataFrame:
    """Counts of each post's terms against the 10,000 most frequent terms found in 5+ posts."""
    tf = text.term_counts(post_terms(spark, root), "post_id", "terms")
    vocab = text.top_vocabulary(tf, "post_id", MIN_POSTS, VOCAB_SIZE)
    return text.vocabulary_counts(tf, vocab, "post_id")


def text_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF of cleaned, stop-word-free post terms, written as a feature table."""
    terms = post_terms(spark, root)
    kept = text.remove_stop_words(terms, "terms", read_table(spark, root, "stop_words"), "post_id")
    features = text.tf_idf(kept, "post_id", "terms")
    return persist_outputs(spark, "text_feature_table", {"features": features})["features"]


TAG_SEED = "9999"


def tag_classifier_report(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """One-vs-rest logistic tag model on a capped vocabulary of cleaned words.

    The vocabulary (10,000 most frequent terms in 5+ train posts, ties by
    term) is computed with Spark aggregates on train rows and handed to a
    ``CountVectorizerModel``, so test posts never shape it.
    """
    posts = tagged_posts(spark, root)
    complete = posts.na.drop("any", subset=["post", "tags"])
    words = complete.select(
        "post_id", "tags", tx.split_words(tx.clean_words("post")).alias("words")
    )
    words = StopWordsRemover(inputCol="words", outputCol="terms").transform(words)
    # Tag codes are a fixed naming of the label values (every complete post),
    # so every test post keeps its tag even if train happens to lack it.
    indexer = StringIndexer(inputCol="tags", outputCol="label", stringOrderType="frequencyDesc").fit(words)
    words = indexer.transform(words)
    train, test = sampling.split_parts(words, "post_id", TAG_SEED)
    train = train.cache()
    tf = text.term_counts(train.select("post_id", "terms"), "post_id", "terms")
    vocab_rows = text.top_vocabulary(tf, "post_id", MIN_POSTS, VOCAB_SIZE).orderBy("term_index").collect()
    vocabulary = [r.term for r in vocab_rows] or [""]
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="terms", outputCol="features")
    model = Pipeline(stages=[vectorizer, OneVsRest(classifier=LogisticRegression(maxIter=10), parallelism=8)]).fit(train)
    scored = model.transform(test)
    tags = indexer.labels
    names = F.element_at(F.array(*[F.lit(t) for t in tags]), F.col("label").cast("int") + 1)
    per = metrics.per_class_metrics(scored).withColumn("tag", names)
    summary = per.select("tag", "support", "precision", "recall", "f1", "false_positive_rate", "accuracy")
    split_shapes = profile.completeness(train.drop("terms", "words"), "train").unionByName(
        profile.completeness(test.drop("terms", "words"), "test")
    ).withColumn("columns", F.lit(len(posts.columns)))
    return {
        "summary": summary,
        "value_counts": profile.value_counts(complete, ["tags"]),
        "splits": split_shapes,
        "confusion": metrics.confusion_counts(scored, names=tags),
        "cached": [train],
    }


def post_tag_classifier(spark: SparkSession, root: str) -> DataFrame:
    return publish(spark, "post_tag_classifier", tag_classifier_report(spark, root), "summary")


# Reference SQL (DuckDB dialect) over views ``tagged_posts`` and ``stop_words``.
_CLEAN = """array_to_string(list_filter(string_split_regex(regexp_replace(regexp_replace(
    lower(post), 'https?://[^\\s]*', '', 'g'), '[^a-z0-9]', ' ', 'g'), ' +'),
    lambda w: length(w) > 2 AND NOT regexp_matches(w, '^[0-9]+$')), ' ')"""

CLEAN_POSTS_SQL = f"SELECT post_id, {_CLEAN} AS clean_post FROM tagged_posts"

COMPLETE_POSTS_SQL = "SELECT * FROM tagged_posts WHERE post IS NOT NULL AND tags IS NOT NULL"

POST_TERM_VOCABULARY_COUNTS_SQL = f"""
WITH t AS (SELECT post_id, unnest(string_split({_CLEAN}, ' ')) AS term FROM tagged_posts WHERE post IS NOT NULL),
tf AS (SELECT post_id, term, count(*) AS c FROM t WHERE term <> '' GROUP BY ALL),
v AS (SELECT term, sum(c) AS total FROM tf GROUP BY term HAVING count(*) >= 5),
r AS (SELECT term, CAST(row_number() OVER (ORDER BY total DESC, term) - 1 AS INTEGER) AS term_index FROM v)
SELECT post_id, term, term_index, c AS count FROM tf JOIN r USING (term) WHERE term_index < 10000
"""

POST_TERM_WEIGHTS_SQL = f"""
WITH p AS (SELECT post_id, {_CLEAN} AS c FROM tagged_posts WHERE post IS NOT NULL),
s AS (SELECT DISTINCT lower(regexp_replace(word, '^\\s+|\\s+$', '', 'g')) AS w FROM stop_words),
t AS (SELECT post_id, unnest(string_split(c, ' ')) AS term FROM p),
k AS (SELECT * FROM t WHERE term <> '' AND lower(term) NOT IN (SELECT w FROM s WHERE w <> '')),
tf AS (SELECT post_id, term, CAST(count(*) AS DOUBLE) AS tf FROM k GROUP BY ALL),
d AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS (SELECT count(*) AS n FROM p)
SELECT post_id, term, tf, ln((n + 1.0) / (df + 1.0)) AS idf, tf * ln((n + 1.0) / (df + 1.0)) AS tfidf
FROM tf JOIN d USING (term), n
"""
