"""Labelled text messages: parsing, token features and spam classifiers.

Every job starts from ``parse_lines``: a raw line is ``label<TAB>message``;
the label must be exactly 'ham' or 'spam'.  Token features are Spark SQL
array expressions; model features use ``pyspark.ml`` stages inside a
``Pipeline`` so a fitted model can be saved and used to score a stream.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import FMClassifier, LinearSVC, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IDF, HashingTF, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import text as tx
from quarry.functions.hashing import hash_bits, unit_hash
from quarry.functions.parsing import strip_space
from quarry.operators import decomposition, metrics, sampling, text
from quarry.operators import models as models_op
from quarry.operators.annotate import annotate_partitions
from quarry.operators.selection import marker_terms
from quarry.sources.tables import read_table
from quarry.sources.writer import persist_outputs, publish

POSITIVE_LABEL = "spam"
LABELS = ("ham", "spam")


# Declared schema of raw message lines.
LINE_SCHEMA = "line_id bigint, line string, sent_at timestamp, logged_at timestamp"


def sms_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines read against their declared schema."""
    return read_table(spark, root, "sms_lines", schema=LINE_SCHEMA)


def split_line(line) -> dict:
    """Label, message and validity of a raw line, as column expressions."""
    parts = F.split(line, "\t", -1)
    has_tab = F.size(parts) > 1
    label = strip_space(parts[0])
    message = F.array_join(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(1))), " ")
    reason = F.when(~has_tab, "no_tab").when(~label.isin(*LABELS), "bad_label")
    return {"label": label, "message": message, "reason": reason}


def parse_lines(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid messages, quarantined lines with a reason)."""
    p = split_line(F.col("line"))
    tagged = raw.select(
        "line_id", "line", "sent_at", "logged_at",
        p["label"].alias("label"), p["message"].alias("message"), p["reason"].alias("reason"),
    )
    valid = tagged.where(F.col("reason").isNull()).select(
        "line_id",
        "label",
        F.when(F.col("label") == POSITIVE_LABEL, 1.0).otherwise(0.0).alias("label_value"),
        "message",
        "sent_at",
        "logged_at",
    )
    quarantine = tagged.where(F.col("reason").isNotNull()).select("line_id", "line", "reason")
    return valid, quarantine


def messages(spark: SparkSession, root: str) -> DataFrame:
    return parse_lines(sms_lines(spark, root))[0]


def sms_line_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Parse and validate lines; write the message table and the quarantine."""
    valid, bad = parse_lines(sms_lines(spark, root))
    counts = valid.agg(F.count(F.lit(1)).alias("valid")).crossJoin(bad.agg(F.count(F.lit(1)).alias("quarantined")))
    out = persist_outputs(spark, "sms_line_ingest", {"messages": valid, "quarantine": bad, "counts": counts})
    return out["messages"]


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased message split at every white-space character (empty tokens kept)."""
    return messages(spark, root).select("line_id", tx.whitespace_tokens("message").alias("tokens"))


def filter_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of two or more letters or digits only."""
    return tokenize(spark, root).select("line_id", tx.letter_digit_tokens("tokens").alias("tokens"))


def remove_stopwords(spark: SparkSession, root: str) -> DataFrame:
    """Tokens without the stop words of the ``stop_words`` table (case ignored)."""
    stops = read_table(spark, root, "stop_words")
    return text.remove_stop_words(tokenize(spark, root), "tokens", stops, "line_id").select("line_id", "tokens")


HASH_BUCKETS = 5000


def hashing_tf(spark: SparkSession, root: str) -> DataFrame:
    """Token counts per line in 5000 hash buckets."""
    return text.hashed_counts(tokenize(spark, root), "line_id", "tokens", HASH_BUCKETS)


def tf_idf(spark: SparkSession, root: str) -> DataFrame:
    """Term counts weighted by ln((N+1)/(df+1)) over all valid lines."""
    toks = tokenize(spark, root).select("line_id", tx.drop_empty("tokens").alias("tokens"))
    return text.tf_idf(toks, "line_id", "tokens").select("line_id", "term", "tf", "idf", "tfidf")


SPLIT_SEED = "12345"


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """80/20 split within each label with exact shares."""
    m = messages(spark, root).select("line_id", "label")
    return sampling.stratified_split(m, "line_id", "label", SPLIT_SEED, 0.8).select("line_id", "label", "split")


def split_messages(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(split, train, test): the stratified split of valid messages, persisted once.

    Model jobs read train and test several times (feature fits, model fits,
    scoring); persisting the split keeps parsing and ranking to one pass.
    The caller unpersists ``split`` when done.
    """
    m = messages(spark, root).select("line_id", "label", "label_value", "message")
    s = models_op.keep_for_fits(sampling.stratified_split(m, "line_id", "label", SPLIT_SEED, 0.8))
    return s, s.where(F.col("split") == "train").drop("split"), s.where(F.col("split") == "test").drop("split")


# Irregular English forms and their base forms (a small fixed dictionary).
IRREGULAR_LEMMAS = {
    "am": "be", "is": "be", "are": "be", "was": "be", "were": "be", "been": "be", "being": "be",
    "has": "have", "had": "have", "having": "have", "does": "do", "did": "do", "done": "do",
    "went": "go", "gone": "go", "goes": "go", "going": "go", "doing": "do", "got": "get", "gotten": "get", "made": "make",
    "said": "say", "says": "say", "came": "come", "took": "take", "taken": "take", "knew": "know",
    "known": "know", "thought": "think", "saw": "see", "seen": "see", "gave": "give", "given": "give",
    "told": "tell", "felt": "feel", "left": "leave", "kept": "keep", "bought": "buy", "brought": "bring",
    "sent": "send", "won": "win", "ran": "run", "sat": "sit", "met": "meet", "paid": "pay",
    "children": "child", "men": "man", "women": "woman", "people": "person", "feet": "foot",
    "mice": "mouse", "teeth": "tooth", "better": "good", "best": "good", "worse": "bad", "worst": "bad",
}

# Sentence ends: '.', '!' or '?' runs followed by white space.
SENTENCE_BREAK = r"(?<=[.!?])\s+"
# A word (letters/digits with inner apostrophes or decimal points) or one punctuation mark.
WORD_OR_PUNCT = r"[\p{L}\p{N}]+(?:['’.,][\p{L}\p{N}]+)*|[^\s\p{L}\p{N}]"


def sentence_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Each message split into sentences, each sentence into word and punctuation tokens (case kept)."""
    m = messages(spark, root)
    sentences = m.select("line_id", F.posexplode(F.split(F.trim("message"), SENTENCE_BREAK)).alias("sentence_no", "sentence"))
    return sentences.where(F.col("sentence") != "").select(
        "line_id",
        F.col("sentence_no").cast("int").alias("sentence_no"),
        "sentence",
        F.regexp_extract_all("sentence", F.lit(WORD_OR_PUNCT), 0).alias("tokens"),
    )


def lemmatize(spark: SparkSession, root: str) -> DataFrame:
    """Word tokens of each message reduced to lower-case base forms, in token order.

    Irregular forms come from a dictionary and a final 's is dropped; other
    words take the base form that the messages themselves use.
    """
    irregular = F.create_map(*[F.lit(x) for kv in IRREGULAR_LEMMAS.items() for x in kv])
    m = messages(spark, root)
    words = F.filter(F.regexp_extract_all("message", F.lit(WORD_OR_PUNCT), 0), lambda t: t.rlike(r"^[\p{L}\p{N}]"))
    plain = lambda t: F.coalesce(F.element_at(irregular, F.lower(t)), F.regexp_replace(F.lower(t), "(?<=.)['’]s$", ""))
    tokens = m.select("line_id", words.alias("tokens")).withColumn("lemmas", F.transform("tokens", plain))
    return text.replace_forms(tokens, "lemmas", text.corpus_lemmas(tokens, "lemmas"), "line_id").select("line_id", "tokens", "lemmas")


# A web address up to white space, a sum of money, or a run of ten or more digits.
MENTION = re.compile(
    r"(?P<url>[Hh][Tt][Tt][Pp][Ss]?://[^ \t\n\x0b\f\r]+)|(?P<money>[£€$][0-9]+(?:[.,][0-9]+)*)|(?P<phone>[0-9]{10,})"
)


def mention_finder() -> Callable[[pd.Series], pd.Series]:
    """Annotator that lists the mentions of each message from left to right."""
    found = lambda message: [{"start": m.start() + 1, "kind": m.lastgroup, "mention": m.group()} for m in MENTION.finditer(message)]
    return lambda column: column.map(found)


def find_mentions(valid: DataFrame, build: Callable[[], Callable[[pd.Series], pd.Series]] = mention_finder) -> DataFrame:
    """One row per mention in ``message``; ``build`` sets up another annotator once per task."""
    kind = "array<struct<start:int,kind:string,mention:string>>"
    found = annotate_partitions(valid.select("line_id", "label", "message"), build, "message", "mentions", kind)
    return found.select("line_id", "label", F.inline("mentions"))


def message_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Web addresses, phone numbers and sums of money in messages: what spam asks people to do."""
    return find_mentions(messages(spark, root))


# Naive Bayes ----------------------------------------------------------------------

def spam_marker_words(spark: SparkSession, root: str) -> DataFrame:
    """Words whose presence separates spam from ham beyond chance, to choose features and explain the spam filters."""
    valid = messages(spark, root).select("label", tx.drop_empty(tx.whitespace_tokens("message")).alias("tokens"))
    return marker_terms(valid, "tokens", F.col("label") == POSITIVE_LABEL).select(
        F.col("term").alias("token"), F.col("positives").alias("spam_lines"), F.col("negatives").alias("ham_lines"), "chi_square", "selected"
    )


BAYES_SEED = "42"


def naive_bayes_scores(spark: SparkSession, root: str) -> DataFrame:
    """Multinomial naive Bayes with add-one smoothing, as joins and aggregates.

    Train lines have u('42', line_id) < 0.8.  Vocabulary V = distinct train
    tokens; weights log((count(t, c) + 1) / (tokens(c) + |V|)); priors
    log((n_c + 1) / (n + 2)).  A test line's log odds is the prior
    difference plus its token counts times the weight differences; tokens
    outside V are ignored.  Nothing is capped or collected.
    """
    m = messages(spark, root).select(
        "line_id", "label_value", tx.drop_empty(tx.whitespace_tokens("message")).alias("tokens")
    )
    is_train = unit_hash(BAYES_SEED, "line_id") < F.lit(0.8)
    train, test = m.where(is_train), m.where(~is_train)
    spam = F.col("label_value") == 1.0

    class_tokens = train.select("label_value", F.explode("tokens").alias("term")).groupBy("term").agg(
        F.count_if(spam).alias("_cs"), F.count_if(~spam).alias("_ch")
    )
    totals = train.agg(
        F.count_if(spam).alias("_ns"),
        F.count_if(~spam).alias("_nh"),
        F.sum(F.when(spam, F.size("tokens")).otherwise(0)).alias("_ts"),
        F.sum(F.when(~spam, F.size("tokens")).otherwise(0)).alias("_th"),
    ).crossJoin(class_tokens.agg(F.count(F.lit(1)).alias("_v")))
    weights = class_tokens.crossJoin(F.broadcast(totals)).select(
        "term",
        (
            F.log((F.col("_cs") + 1) / (F.col("_ts") + F.col("_v")))
            - F.log((F.col("_ch") + 1) / (F.col("_th") + F.col("_v")))
        ).alias("_w"),
    )
    prior = totals.select(
        (F.log((F.col("_ns") + 1) / (F.col("_ns") + F.col("_nh") + 2))
         - F.log((F.col("_nh") + 1) / (F.col("_ns") + F.col("_nh") + 2))).alias("_prior")
    )
    test_terms = text.term_counts(test, "line_id", "tokens")
    evidence = text.join_by_term(test_terms, weights, "term", "line_id").groupBy("line_id").agg(F.sum(F.col("tf") * F.col("_w")).alias("_e"))
    scored = (
        test.select("line_id", "label_value")
        .join(evidence, "line_id", "left")
        .crossJoin(F.broadcast(prior))
        .withColumn("log_odds", F.col("_prior") + F.coalesce(F.col("_e"), F.lit(0.0)))
    )
    return scored.select(
        "line_id", "label_value", "log_odds", F.when(F.col("log_odds") > 0, 1.0).otherwise(0.0).alias("prediction")
    )


def spam_naive_bayes(spark: SparkSession, root: str) -> DataFrame:
    return naive_bayes_scores(spark, root)


# Logistic regression with a grid search ---------------------------------------------


def text_pipeline(num_features: int, max_iter: int = 10, reg: float = 0.0) -> Pipeline:
    """Tokenizer -> hashed term counts -> IDF -> logistic regression, on ``message``."""
    return Pipeline(
        stages=[
            Tokenizer(inputCol="message", outputCol="tokens"),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
            IDF(inputCol="tf", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg),
        ]
    )


def _model_row(name: str, scored: DataFrame, buckets, penalty) -> DataFrame:
    scored = scored.withColumn("_score", metrics.positive_score("probability"))
    roc, pr = metrics.curve_areas(scored, "label", "_score")
    conf = metrics.binary_confusion(scored)
    return conf.select(
        F.lit(name).alias("model"),
        "test_rows",
        "tp",
        "fp",
        "tn",
        "fn",
        "accuracy",
        F.lit(roc).alias("roc_auc"),
        F.lit(pr).alias("pr_auc"),
        F.lit(buckets).cast("int").alias("buckets"),
        F.lit(penalty).cast("double").alias("penalty"),
    )


PLAIN_BUCKETS = 1 << 18
GRID_BUCKETS = [1000, 5000, 10000]
GRID_PENALTIES = [1.0, 0.1, 0.03, 0.01]
FOLDS = 10


def grid_search(
    tokens: DataFrame, folds: int, widths: list[int], penalties: list[float], threads: int = 8
) -> list[tuple[int, float, float]]:
    """Mean validation ROC area of every (width, penalty) over ``folds`` folds.

    Equivalent to a cross-validator over a tokenizer -> hashing -> IDF ->
    logistic pipeline, but tokens are hashed once a width, the IDF-weighted
    features of each (fold, width) are built once and shared by the penalties,
    and the folds run from a thread pool so their Spark jobs overlap.
    ``tokens`` has ``tokens``, ``label`` and an integer ``fold`` column.
    """
    from concurrent.futures import ThreadPoolExecutor

    evaluator = BinaryClassificationEvaluator(metricName="areaUnderROC", numBins=0)

    def run(width: int, hashed: DataFrame, fold: int) -> list[tuple[int, float, float]]:
        fit_rows = hashed.where(F.col("fold") != fold)
        idf = IDF(inputCol="tf", outputCol="features").fit(fit_rows)
        fit_rows = idf.transform(fit_rows).select("features", "label").cache()
        held = idf.transform(hashed.where(F.col("fold") == fold)).select("features", "label")
        out = []
        for reg in penalties:
            model = LogisticRegression(maxIter=10, regParam=reg).fit(fit_rows)
            out.append((width, reg, evaluator.evaluate(model.transform(held))))
        fit_rows.unpersist()
        return out

    parts = []
    with ThreadPoolExecutor(max_workers=threads) as pool:
        for width in widths:
            hashing = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=width)
            hashed = hashing.transform(tokens).select("tf", "label", "fold").cache()
            parts += pool.map(lambda fold: run(width, hashed, fold), range(folds))
            hashed.unpersist()
    scores: dict[tuple[int, float], list[float]] = {}
    for part in parts:
        for width, reg, auc in part:
            scores.setdefault((width, reg), []).append(auc)
    return [(w, r, sum(v) / len(v)) for (w, r), v in scores.items()]


def classifier_cv_report(spark: SparkSession, root: str, folds: int = FOLDS) -> dict:
    """Plain and grid-searched spam models scored on the same stratified test rows.

    Folds are assigned by hashing the line id, so the search is reproducible.
    The best (width, penalty) by mean fold ROC area is refitted on all train rows.
    """
    split, train, test = split_messages(spark, root)
    train = train.select("line_id", "message", F.col("label_value").alias("label")).withColumn(
        "fold", F.pmod(hash_bits("fold", "line_id"), F.lit(folds)).cast("int")
    )
    test = test.select("line_id", "message", F.col("label_value").alias("label"))

    plain = text_pipeline(PLAIN_BUCKETS).fit(train)
    rows = [_model_row("plain", plain.transform(test), None, None)]

    tokens = Tokenizer(inputCol="message", outputCol="tokens").transform(train).select("tokens", "label", "fold").cache()
    search = grid_search(tokens, folds, GRID_BUCKETS, GRID_PENALTIES)
    best_buckets, best_penalty, _ = max(search, key=lambda r: (r[2], -r[0], r[1]))
    tuned = text_pipeline(best_buckets, reg=best_penalty).fit(train)
    rows.append(_model_row("tuned", tuned.transform(test), best_buckets, best_penalty))
    summary = rows[0].unionByName(rows[1])
    summary = spark.createDataFrame(summary.collect(), summary.schema)  # two report rows, before unpersisting
    tokens.unpersist()
    split.unpersist()
    search_table = spark.createDataFrame(
        [(int(w), float(r), float(a)) for w, r, a in search], "buckets int, penalty double, mean_roc_auc double"
    )
    return {"summary": summary, "search": search_table, "plain_model": plain}


def spam_classifier_cv(spark: SparkSession, root: str) -> DataFrame:
    return publish(spark, "spam_classifier_cv", classifier_cv_report(spark, root), "summary")


def fit_plain_model(spark: SparkSession, root: str):
    """The untuned spam pipeline fitted on the stratified train rows."""
    split, train, _ = split_messages(spark, root)
    model = text_pipeline(PLAIN_BUCKETS).fit(train.select("message", F.col("label_value").alias("label")))
    split.unpersist()
    return model


# Model comparison on filtered tokens --------------------------------------------------


def filtered_features(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(split, train, test): rows with TF-IDF ``features`` of letter/digit,
    non-stop-word tokens.  IDF weights are fitted on train rows only; the
    caller unpersists ``split``.
    """
    split, train, test = split_messages(spark, root)
    stops = read_table(spark, root, "stop_words")

    def tokens(d: DataFrame) -> DataFrame:
        t = d.select("line_id", F.col("label_value").alias("label"), tx.letter_digit_tokens(tx.whitespace_tokens("message")).alias("tokens"))
        return text.remove_stop_words(t, "tokens", stops, "line_id")

    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=HASH_BUCKETS)
    tr, te = tf.transform(tokens(train)), tf.transform(tokens(test))
    idf = IDF(inputCol="tf", outputCol="features").fit(tr)
    return split, idf.transform(tr).select("line_id", "label", "features"), idf.transform(te).select("line_id", "label", "features")


def model_comparison_report(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Two logistic solvers and a linear SVM on the same features and test rows."""
    split, train, test = filtered_features(spark, root)
    train, test = train.cache(), test.cache()
    models = {
        # Gradient steps on samples of the rows. A factorization machine whose factors start at nothing is a logistic model.
        "logistic_sgd": FMClassifier(
            solver="gd", factorSize=1, initStd=1e-12, regParam=0.001, maxIter=100, stepSize=1.0, miniBatchFraction=0.2, seed=1
        ),
        "logistic_lbfgs": LogisticRegression(regParam=0.001),
        "linear_svm": LinearSVC(maxIter=100, regParam=0.001, standardization=False),
    }
    fitted = models_op.fit_all(models, train, threads=3)
    rows = []
    for name, model in fitted.items():
        scored = model.transform(test).withColumn("_score", vector_to_array("rawPrediction")[1])
        roc, _ = metrics.curve_areas(scored, "label", "_score")
        q = metrics.multiclass_summary(scored)
        rows.append(q.select(F.lit(name).alias("model"), "test_rows", "accuracy", "weighted_precision", "weighted_recall", F.lit(roc).alias("roc_auc")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    out = spark.createDataFrame(out.collect(), out.schema)  # three report rows, computed before unpersisting
    train.unpersist()
    test.unpersist()
    split.unpersist()
    return {"summary": out}


def spam_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    return model_comparison_report(spark, root)["summary"]


def spam_lemma_features(spark: SparkSession, root: str) -> DataFrame:
    """Whether spam is told apart better by dictionary forms than by the words as written."""
    split, _, _ = split_messages(spark, root)
    stops = read_table(spark, root, "stop_words")
    written = split.select(
        "line_id", "split", F.col("label_value").alias("label"),
        tx.letter_digit_tokens(tx.whitespace_tokens("message")).alias("tokens"),
    )
    variants = {"tokens": written, "lemmas": text.replace_forms(written, "tokens", read_table(spark, root, "word_forms"), "line_id")}
    rows = []
    for name, variant in variants.items():
        kept = text.remove_stop_words(variant, "tokens", stops, "line_id").cache()
        counted = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=HASH_BUCKETS).transform(kept)
        train = counted.where("split = 'train'")
        model = Pipeline(stages=[
            IDF(inputCol="tf", outputCol="features"), LogisticRegression(maxIter=100, regParam=0.001)
        ]).fit(train)
        scored = model.transform(counted.where("split = 'test'")).withColumn("_score", metrics.positive_score("rawPrediction"))
        roc, _ = metrics.curve_areas(scored, "label", "_score")
        quality = metrics.binary_confusion(scored).first()
        terms = train.select(F.explode("tokens")).distinct().count()
        rows.append((name, terms, quality.test_rows, quality.accuracy, roc))
        kept.unpersist()
    split.unpersist()
    return spark.createDataFrame(
        rows, "features string, distinct_terms bigint, test_rows bigint, accuracy double, roc_auc double"
    )


# Principal components of term weights ---------------------------------------------------

COMPONENTS = 100


def pca_classifier_report(spark: SparkSession, root: str, k: int = COMPONENTS) -> dict[str, DataFrame]:
    """TF-IDF reduced to the top-k components of centred train rows, then logistic.

    Components come from distributed subspace iteration over the sparse train
    rows; train and test rows are centred with the train mean and projected
    with the same loadings.
    """
    split, train, test = split_messages(spark, root)

    def prep(d: DataFrame) -> DataFrame:
        return d.select(F.col("label_value").alias("label"), tx.whitespace_tokens("message").alias("tokens"))

    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=HASH_BUCKETS)
    tr, te = tf.transform(prep(train)), tf.transform(prep(test))
    idf = IDF(inputCol="tf", outputCol="tfidf").fit(tr)
    tr = idf.transform(tr).select("label", "tfidf").cache()
    te = idf.transform(te).select("label", "tfidf")
    comps = decomposition.fit_components(tr, "tfidf", k)
    train_rows = decomposition.project(tr, "tfidf", comps).cache()
    model = LogisticRegression(regParam=0.001).fit(train_rows)
    scored = model.transform(decomposition.project(te, "tfidf", comps)).select(
        "label", "prediction", metrics.positive_score("probability").alias("_score")
    ).cache()
    roc, _ = metrics.curve_areas(scored, "label", "_score")
    summary = metrics.binary_confusion(scored).select(
        "test_rows", "accuracy", F.lit(roc).alias("roc_auc"), F.lit(comps.explained).alias("explained")
    )
    summary = spark.createDataFrame(summary.collect(), summary.schema)  # one report row, before unpersisting
    tr.unpersist()
    train_rows.unpersist()
    scored.unpersist()
    split.unpersist()
    return {"summary": summary}


def spam_pca_classifier(spark: SparkSession, root: str) -> DataFrame:
    return pca_classifier_report(spark, root)["summary"]


# Reference SQL (DuckDB dialect) over views ``sms_lines`` and ``stop_words``.
_VALID_LINES = """
SELECT line_id, sent_at, logged_at, string_split(line, chr(9)) AS parts,
       regexp_replace(string_split(line, chr(9))[1], '^\\s+|\\s+$', '', 'g') AS label
FROM sms_lines"""

PARSED_MESSAGES_SQL = f"""
WITH p AS ({_VALID_LINES})
SELECT line_id, label, CASE WHEN label = 'spam' THEN 1.0 ELSE 0.0 END::DOUBLE AS label_value,
       array_to_string(parts[2:], ' ') AS message, sent_at, logged_at
FROM p WHERE len(parts) > 1 AND label IN ('ham', 'spam')
"""

_SEP = "'[ \\t\\n\\v\\f\\r]'"
_TOKENS = f"""CASE WHEN message = '' THEN ['']
  WHEN regexp_replace(lower(message), {_SEP[:-1]}+$', '') = '' THEN []::VARCHAR[]
  ELSE regexp_split_to_array(regexp_replace(lower(message), {_SEP[:-1]}+$', ''), {_SEP}) END"""

MESSAGE_TOKENS_SQL = f"WITH m AS ({PARSED_MESSAGES_SQL}) SELECT line_id, {_TOKENS} AS tokens FROM m"

LETTER_DIGIT_TOKENS_SQL = f"""
WITH t AS ({MESSAGE_TOKENS_SQL})
SELECT line_id, list_filter(tokens, lambda x: length(x) >= 2 AND regexp_full_match(x, '[\\p{{L}}\\p{{Nd}}]+')) AS tokens
FROM t
"""

TOKENS_WITHOUT_STOP_WORDS_SQL = f"""
WITH t AS ({MESSAGE_TOKENS_SQL}),
s AS (SELECT list(DISTINCT w) AS stop FROM (SELECT lower(regexp_replace(word, '^\\s+|\\s+$', '', 'g')) AS w
      FROM stop_words) WHERE w <> '')
SELECT line_id, list_filter(tokens, lambda x: NOT list_contains(stop, lower(x))) AS tokens FROM t, s
"""

MESSAGE_TERM_WEIGHTS_SQL = f"""
WITH t AS ({MESSAGE_TOKENS_SQL}),
u AS (SELECT line_id, unnest(tokens) AS term FROM t),
tf AS (SELECT line_id, term, CAST(count(*) AS DOUBLE) AS tf FROM u WHERE term <> '' GROUP BY ALL),
d AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS (SELECT count(*) AS n FROM t)
SELECT line_id, term, tf, ln((n + 1.0) / (df + 1.0)) AS idf, tf * ln((n + 1.0) / (df + 1.0)) AS tfidf
FROM tf JOIN d USING (term), n
"""


def _u_sql(seed: str) -> str:
    from quarry.functions.hashing import unit_hash_sql

    return unit_hash_sql(seed, "line_id")


STRATIFIED_SPLIT_SQL = f"""
WITH m AS ({PARSED_MESSAGES_SQL}),
r AS (SELECT line_id, label, row_number() OVER (PARTITION BY label ORDER BY {_u_sql('12345')}, line_id) AS k,
             count(*) OVER (PARTITION BY label) AS n FROM m)
SELECT line_id, label, CASE WHEN k <= floor(0.8 * n + 0.5) THEN 'train' ELSE 'test' END AS split FROM r
"""

NAIVE_BAYES_LOG_ODDS_SQL = f"""
WITH m AS ({PARSED_MESSAGES_SQL}),
t AS (SELECT line_id, label_value, list_filter({_TOKENS}, lambda x: x <> '') AS tokens,
             {_u_sql('42')} < 0.8 AS is_train FROM m),
tr AS (SELECT * FROM t WHERE is_train),
c AS (SELECT term, count(*) FILTER (WHERE label_value = 1.0) AS cs, count(*) FILTER (WHERE label_value = 0.0) AS ch
      FROM (SELECT label_value, unnest(tokens) AS term FROM tr) GROUP BY term),
tot AS (SELECT count(*) FILTER (WHERE label_value = 1.0) AS ns, count(*) FILTER (WHERE label_value = 0.0) AS nh,
               sum(len(tokens)) FILTER (WHERE label_value = 1.0) AS ts, sum(len(tokens)) FILTER (WHERE label_value = 0.0) AS th,
               (SELECT count(*) FROM c) AS v FROM tr),
w AS (SELECT term, ln((cs + 1.0) / (ts + v)) - ln((ch + 1.0) / (th + v)) AS w FROM c, tot),
te AS (SELECT * FROM t WHERE NOT is_train),
e AS (SELECT line_id, sum(w) AS e FROM (SELECT line_id, unnest(tokens) AS term FROM te) JOIN w USING (term) GROUP BY line_id),
s AS (SELECT te.line_id, te.label_value,
             ln((ns + 1.0) / (ns + nh + 2.0)) - ln((nh + 1.0) / (ns + nh + 2.0)) + coalesce(e.e, 0.0) AS log_odds
      FROM te LEFT JOIN e USING (line_id), tot)
SELECT line_id, label_value, log_odds, CASE WHEN log_odds > 0 THEN 1.0 ELSE 0.0 END::DOUBLE AS prediction FROM s
"""
