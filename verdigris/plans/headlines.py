"""Headline classification: climate news against general news.

Two feeds of headlines are lower-cased, de-duplicated per feed, stripped to
letters and spaces without short words, and labelled 1 (climate) or 0
(general).  Each cleaned headline goes to training or test by a hash of its
text, so the split is repeatable and independent of partitioning.  Training
headlines alone define the vocabulary (the 5,000 most frequent terms), the
inverse document frequencies and the class weights that balance the two
feeds; four weighted classifiers are then fitted on TF-IDF features and
compared on the test headlines.

Per-row work (lower-casing, cleaning, tokenising, hashing, vectorising) is
narrow and runs in whole-stage code generation; the shuffles are the
de-duplication on (feed, text) and the term counts, both of which combine on
the map side, so a headline repeated many times costs one partial row per
task.  Only the capped vocabulary and two class counts reach the driver.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdigris.functions.stopwords import ENGLISH_STOP_WORDS, sql_list
from verdigris.functions.text import clean_headline, space_tokens
from verdigris.operators import classifiers, terms
from verdigris.operators.layout import fixed_layout
from verdigris.operators.split import hash_split
from verdigris.sources.sinks import write_table
from verdigris.sources.tables import read_table, table_path
from verdigris.storage import fresh_dir, materialize

# Feed name -> class label.
FEED_LABELS = {"climate": 1, "general": 0}
SPLIT_SEED = 27
TRAIN_FRACTION = 0.8
VOCABULARY_SIZE = 5000
ROW_KEY = ("feed", "raw_lower")

HEADLINE_SCHEMA = (
    "article_id BIGINT, feed STRING, headline STRING, short_description STRING, category STRING, "
    "outlet STRING, url STRING, published_at TIMESTAMP_NTZ, ingested_at TIMESTAMP_NTZ"
)


def feed_label(feed) -> F.Column:
    out = None
    for name, label in FEED_LABELS.items():
        out = (F.when(feed == name, F.lit(label)) if out is None else out.when(feed == name, F.lit(label)))
    return out.cast("int")


def read_headlines(spark: SparkSession, data_dir: str, columns=("article_id", "feed", "headline")) -> DataFrame:
    return read_table(spark, data_dir, "news_headlines", columns)


# ------------------------------------------------------------- preparation

def distinct_lowered(news: DataFrame) -> DataFrame:
    """``(feed, raw_lower, headline)`` once per feed and lower-cased text.

    A null headline counts as one value.  The cleaned text is computed
    before the de-duplication and carried through it, so later filters on
    it apply to the de-duplicated rows instead of being pushed below the
    aggregation and evaluated again on every raw row.
    """
    known = news.where(F.col("feed").isin(*FEED_LABELS))
    lowered = known.select("feed", F.lower("headline").alias("raw_lower"))
    return lowered.withColumn("headline", clean_headline(F.col("raw_lower"))).dropDuplicates(list(ROW_KEY))


def cleaned(lowered: DataFrame) -> DataFrame:
    """Cleaned, non-empty headlines with their label; spaces-only text stays."""
    out = lowered.select(*ROW_KEY, "headline", feed_label(F.col("feed")).alias("label"))
    return out.where(F.col("headline").isNotNull() & (F.col("headline") != ""))


def with_split(clean: DataFrame, seed: int = SPLIT_SEED, fraction: float = TRAIN_FRACTION) -> DataFrame:
    return clean.withColumn("split", hash_split(F.col("headline"), seed, fraction))


def with_tokens(rows: DataFrame, stop_words=ENGLISH_STOP_WORDS, drop_empty_tokens: bool = False) -> DataFrame:
    """Space-split tokens without stop words; order and repeats kept, empty tokens too unless dropped."""
    split = rows.withColumn("_words", space_tokens(F.col("headline")))
    remover = StopWordsRemover(inputCol="_words", outputCol="tokens", stopWords=list(stop_words))
    out = remover.transform(split).drop("_words")
    return out.withColumn("tokens", F.array_remove("tokens", "")) if drop_empty_tokens else out


def prepared(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Cleaned, split and tokenised headlines: the input of every feature job."""
    return with_tokens(with_split(cleaned(distinct_lowered(read_headlines(spark, data_dir))), seed))


def vocabulary(tokens: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """``(idx, term, tf, df, idf)`` of the ``size`` most frequent training terms."""
    train = tokens.where(F.col("split") == "train")
    n_train = train.select(F.count("*")).scalar()
    stats = terms.term_stats(train)
    top = terms.numbered(terms.most_frequent(stats, size), F.desc("tf"), F.asc("term"))
    return top.select("idx", "term", "tf", "df", terms.smoothed_idf(n_train, "df").alias("idf"))


def class_weight_table(rows: DataFrame) -> DataFrame:
    """Per label present in training: count, share and the weight that balances classes."""
    counts = rows.where(F.col("split") == "train").agg(
        F.count_if(F.col("label") == 1).alias("n1"), F.count_if(F.col("label") == 0).alias("n0"),
        F.count("*").alias("n"),
    )
    per_label = F.array(
        F.struct(F.lit(1).alias("label"), F.col("n1").alias("count"), F.col("n0").alias("other")),
        F.struct(F.lit(0).alias("label"), F.col("n0").alias("count"), F.col("n1").alias("other")),
    )
    return counts.select("n", F.inline(per_label)).where(F.col("count") > 0).select(
        "label", F.col("count").alias("n"),
        (F.col("count") / F.col("n")).alias("share"), (F.col("other") / F.col("n")).alias("weight"),
    )


def weighted_features(tokens: DataFrame, vocab: DataFrame) -> DataFrame:
    """TF-IDF vectors over the training vocabulary with each row's class weight."""
    return weighted_features_and_prior(tokens, vocab)[0]


def weighted_features_and_prior(tokens: DataFrame, vocab: DataFrame) -> tuple[DataFrame, float]:
    """Weighted features and the naive Bayes prior log-odds of the training classes."""
    table = {r["label"]: r for r in class_weight_table(tokens).collect()}
    weight = F.when(F.col("label") == 1, F.lit(table[1]["weight"] if 1 in table else 0.0)).otherwise(
        F.lit(table[0]["weight"] if 0 in table else 0.0))
    n1, n0 = (table[1]["n"] if 1 in table else 0), (table[0]["n"] if 0 in table else 0)
    feats = terms.VocabularyModel.from_frame(vocab).transform(tokens).withColumn("weight", weight)
    return feats, classifiers.balanced_prior_log_odds(n1, n0)


# ------------------------------------------------------------- queries

def ingest_headline_feeds(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Read the feeds with a declared schema, label each row by feed, write the table.

    Rows of any other (or a null) feed go to a quarantine table instead.
    """
    output_dir = output_dir or fresh_dir(spark, "headline-feeds")
    news = spark.read.schema(HEADLINE_SCHEMA).parquet(table_path(data_dir, "news_headlines")).select(
        "article_id", "feed", "headline"
    )
    known = F.coalesce(F.col("feed").isin(*FEED_LABELS), F.lit(False))
    labelled = news.where(known).withColumn("label", feed_label(F.col("feed")))
    write_table(news.where(~known), f"{output_dir}/quarantine")
    return write_table(labelled, f"{output_dir}/headlines")


def clean_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased, de-duplicated per feed, cleaned non-empty headlines with labels."""
    return cleaned(distinct_lowered(read_headlines(spark, data_dir)))


def split_headlines(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Cleaned headlines with their 80/20 hash split."""
    return with_split(clean_headlines(spark, data_dir), seed)


def headline_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at each stage: distinct per feed, combined after cleaning, train and test."""
    lowered = distinct_lowered(read_headlines(spark, data_dir))
    text = F.col("headline")
    kept = text.isNotNull() & (text != "")
    side = hash_split(text, SPLIT_SEED, TRAIN_FRACTION)
    counts = lowered.agg(
        F.count_if(F.col("feed") == "climate").alias("climate_distinct"),
        F.count_if(F.col("feed") == "general").alias("general_distinct"),
        F.count_if(kept).alias("combined"),
        F.count_if(kept & (side == "train")).alias("train"),
        F.count_if(kept & (side == "test")).alias("test"),
    )
    stages = ["climate_distinct", "general_distinct", "combined", "train", "test"]
    return counts.select(F.inline(F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).alias("n")) for s in stages])))


def headline_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (split, label)."""
    return split_headlines(spark, data_dir).groupBy("split", "label").agg(F.count("*").alias("n"))


def headline_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class shares among training rows and the balancing row weights."""
    return class_weight_table(split_headlines(spark, data_dir))


def headline_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every cleaned headline, stop words removed."""
    return prepared(spark, data_dir).select(*ROW_KEY, "split", "label", "tokens")


def headline_vocabulary(spark: SparkSession, data_dir: str, size: int = VOCABULARY_SIZE) -> DataFrame:
    """The most frequent training terms with counts and inverse document frequency."""
    return vocabulary(materialize(prepared(spark, data_dir)), size)


def headline_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second to eleventh most frequent training terms (the first is usually the empty token)."""
    return headline_vocabulary(spark, data_dir).where(F.col("idx").between(1, 10)).select("idx", "term", "tf")


def headline_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF of every headline over the training vocabulary, in long form."""
    tokens = materialize(prepared(spark, data_dir))
    return terms.VocabularyModel.from_frame(vocabulary(tokens)).long_form(tokens, (*ROW_KEY, "split"))


def cross_feed_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned headlines found in both feeds, with their row count in each."""
    counts = clean_headlines(spark, data_dir).groupBy("headline").agg(
        F.count_if(F.col("feed") == "climate").alias("n_climate"),
        F.count_if(F.col("feed") == "general").alias("n_general"),
    )
    return counts.where((F.col("n_climate") > 0) & (F.col("n_general") > 0))


def approx_headline_vocabulary_size(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tokens per feed (HyperLogLog++) and the exact row count."""
    tokens = prepared(spark, data_dir)
    flat = tokens.select("feed", F.posexplode_outer("tokens").alias("pos", "term"))
    first_of_row = F.col("pos").isNull() | (F.col("pos") == 0)
    return flat.groupBy("feed").agg(
        F.approx_count_distinct("term", rsd).alias("approx_terms"),
        F.count_if(first_of_row).alias("exact_rows"),
    )


def scored_test_rows(tokens: DataFrame, names) -> dict:
    """Fit each named model on the training rows of ``tokens`` and score its test rows."""
    vocab = vocabulary(tokens)
    feats, prior = weighted_features_and_prior(tokens, vocab)
    train = feats.where(F.col("split") == "train")
    test = feats.where(F.col("split") == "test").select(*ROW_KEY, "label", "features")
    models = classifiers.fit_all(names, fixed_layout(train, ROW_KEY))
    return {name: classifiers.score(name, models[name], test, prior if name == "naive_bayes" else None)
            for name in names}


def _scored(spark: SparkSession, data_dir: str, names) -> dict:
    return scored_test_rows(materialize(prepared(spark, data_dir)), names)


def _model_rows(spark: SparkSession, data_dir: str, name: str, score_col: str) -> DataFrame:
    scored = _scored(spark, data_dir, [name])[name]
    return scored.select(*ROW_KEY, "label", F.col("prediction").cast("int"), score_col)


def headline_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted multinomial naive Bayes (smoothing 3): prediction and log-odds margin per test row."""
    return _model_rows(spark, data_dir, "naive_bayes", "margin")


def headline_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted L2 logistic regression: prediction and probability per test row."""
    return _model_rows(spark, data_dir, "logistic_regression", "probability")


def headline_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted gradient-boosted trees (100 rounds, depth 6): prediction and probability per test row."""
    return _model_rows(spark, data_dir, "boosted_trees", "probability")


def headline_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted linear SVM (penalty 0.3): prediction and margin per test row."""
    return _model_rows(spark, data_dir, "linear_svm", "margin")


def headline_term_log_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each vocabulary term points to climate (positive) or general (negative) news.

    The weighted naive Bayes model's per-term log-probability difference
    ``theta[1, t] - theta[0, t]``; the model is vocabulary-sized, so its
    coefficients come back from the fit and are joined to the vocabulary.
    """
    tokens = materialize(prepared(spark, data_dir))
    vocab = materialize(vocabulary(tokens), "vocabulary")
    feats = weighted_features(tokens, vocab)
    model = classifiers.fit("naive_bayes", feats.where(F.col("split") == "train"))
    odds = spark.createDataFrame(list(enumerate(classifiers.term_log_odds(model, vocab.count()))), "idx int, log_odds double")
    return vocab.join(F.broadcast(odds), "idx").select("idx", "term", "tf", "log_odds")


def headline_misclassified_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms that pushed wrongly classified test headlines towards the wrong class.

    For each naive Bayes test error, a term contributes ``value * log_odds``
    to the margin; in a false positive the terms with positive contributions
    pushed it wrong, in a false negative those with negative ones.  Per
    (error, term): the wrong rows it pushed and its summed absolute push.
    The per-term log-odds are vocabulary-sized and broadcast.
    """
    tokens = materialize(prepared(spark, data_dir))
    vocab = materialize(vocabulary(tokens), "vocabulary")
    feats, prior = weighted_features_and_prior(tokens, vocab)
    model = classifiers.fit("naive_bayes", feats.where(F.col("split") == "train"))
    test = feats.where(F.col("split") == "test").select(*ROW_KEY, "label", "features")
    wrong = classifiers.score("naive_bayes", model, test, prior).where(F.col("label") != F.col("prediction"))
    odds = vocab.join(F.broadcast(spark.createDataFrame(
        list(enumerate(classifiers.term_log_odds(model, vocab.count()))), "idx int, log_odds double")), "idx")
    long = terms.VocabularyModel.from_frame(vocab).long_form(tokens.where(F.col("split") == "test"), ROW_KEY)
    values = long.join(F.broadcast(odds.select("term", "log_odds")), "term")
    error = F.when(F.col("label") == 0, F.lit("false_positive")).otherwise(F.lit("false_negative"))
    push = F.col("value") * F.col("log_odds")
    pushed = values.join(wrong.select(*ROW_KEY, "label"), list(ROW_KEY)).select(error.alias("error"), "term",
                                                                                push.alias("push"))
    against = ((F.col("error") == "false_positive") & (F.col("push") > 0)) | (
        (F.col("error") == "false_negative") & (F.col("push") < 0))
    return pushed.where(against).groupBy("error", "term").agg(
        F.count("*").alias("rows"), F.sum(F.abs("push")).alias("push"))


def _confusion_table(scored: dict) -> DataFrame:
    parts = [classifiers.confusion(s).withColumn("model", F.lit(name)) for name, s in scored.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _confusions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _confusion_table(_scored(spark, data_dir, classifiers.MODELS))


METRIC_COLUMNS = ("model", "tp", "fp", "fn", "tn", "precision", "recall", "f1")


def compare_headline_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and confusion counts of the four weighted classifiers on test rows."""
    counts = _confusions(spark, data_dir)
    return classifiers.with_metrics(counts).select(*METRIC_COLUMNS)


def compare_classifiers(positive: DataFrame, negative: DataFrame, text_col: str = "Headline",
                        models=classifiers.MODELS, seed: int = SPLIT_SEED, stop_words=ENGLISH_STOP_WORDS,
                        drop_empty_tokens: bool = False) -> DataFrame:
    """The whole study on any two text tables, e.g. two CSV exports read with ``read_feed_csv``.

    Rows of ``positive`` are class 1 and rows of ``negative`` class 0; each
    table is de-duplicated and cleaned on its own, split by the hash of the
    cleaned text, and the named models are compared on the test rows.
    """
    def feed(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("feed"), F.col(f"`{text_col}`").cast("string").alias("headline"))

    news = feed(positive, "climate").unionByName(feed(negative, "general"))
    tokens = materialize(with_tokens(with_split(cleaned(distinct_lowered(news)), seed), stop_words, drop_empty_tokens))
    counts = _confusion_table(scored_test_rows(tokens, list(models)))
    return classifiers.with_metrics(counts).select(*METRIC_COLUMNS)


def headline_confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows by actual and predicted label for each classifier, empty cells as 0."""
    counts = _confusions(spark, data_dir)
    cells = F.array(
        F.struct(F.lit(1).alias("label"), F.lit(1).alias("prediction"), F.col("tp").alias("n")),
        F.struct(F.lit(0).alias("label"), F.lit(1).alias("prediction"), F.col("fp").alias("n")),
        F.struct(F.lit(1).alias("label"), F.lit(0).alias("prediction"), F.col("fn").alias("n")),
        F.struct(F.lit(0).alias("label"), F.lit(0).alias("prediction"), F.col("tn").alias("n")),
    )
    return counts.select("model", F.inline(cells))


# ------------------------------------------------------------- DuckDB statements
# DuckDB statements of the preparation jobs over the raw news_headlines table,
# used to check the jobs' results.

_SPLIT_SQL = r"""
lowered AS (SELECT DISTINCT feed, lower(headline) AS raw_lower FROM news_headlines
            WHERE feed IN ('climate', 'general')),
cleaned AS (
  SELECT feed, raw_lower,
         regexp_replace(regexp_replace(raw_lower, '[^a-zA-Z ]', '', 'g'), '\b[a-zA-Z]{1,2}\b', '', 'g') AS headline,
         CASE feed WHEN 'climate' THEN 1 ELSE 0 END AS label
  FROM lowered),
split AS (
  SELECT feed, raw_lower, headline, label,
         CASE WHEN ('0x' || substr(md5('27:' || headline), 1, 8))::BIGINT < 3435973836.8
              THEN 'train' ELSE 'test' END AS split
  FROM cleaned WHERE headline IS NOT NULL AND headline <> '')
"""

SPLIT_HEADLINES_SQL = "WITH " + _SPLIT_SQL + "SELECT feed, raw_lower, headline, label, split FROM split"

HEADLINE_CLASS_COUNTS_SQL = "WITH " + _SPLIT_SQL + """
SELECT split, label, count(*) AS n FROM split GROUP BY split, label
"""

HEADLINE_CLASS_WEIGHTS_SQL = "WITH " + _SPLIT_SQL + """,
counts AS (SELECT count_if(label = 1) AS n1, count_if(label = 0) AS n0, count(*) AS n FROM split WHERE split = 'train'),
per_label AS (
  SELECT 1 AS label, n1 AS cnt, n0 AS other, n FROM counts
  UNION ALL SELECT 0, n0, n1, n FROM counts)
SELECT label, CAST(cnt AS BIGINT) AS n, cnt / n AS share, other / n AS weight FROM per_label WHERE cnt > 0
"""

CROSS_FEED_HEADLINES_SQL = "WITH " + _SPLIT_SQL + """
SELECT headline, count_if(feed = 'climate') AS n_climate, count_if(feed = 'general') AS n_general
FROM split GROUP BY headline
HAVING count_if(feed = 'climate') > 0 AND count_if(feed = 'general') > 0
"""

HEADLINE_STAGE_COUNTS_SQL = "WITH " + _SPLIT_SQL + """,
counts AS (
  SELECT (SELECT count_if(feed = 'climate') FROM lowered) AS climate_distinct,
         (SELECT count_if(feed = 'general') FROM lowered) AS general_distinct,
         (SELECT count(*) FROM split) AS combined,
         (SELECT count_if(split = 'train') FROM split) AS train,
         (SELECT count_if(split = 'test') FROM split) AS test)
SELECT 'climate_distinct' AS stage, CAST(climate_distinct AS BIGINT) AS n FROM counts
UNION ALL SELECT 'general_distinct', general_distinct FROM counts
UNION ALL SELECT 'combined', combined FROM counts
UNION ALL SELECT 'train', train FROM counts
UNION ALL SELECT 'test', test FROM counts
"""

_TOKENS_SQL = _SPLIT_SQL + f""",
tokens AS (
  SELECT feed, raw_lower, split, label,
         list_filter(CASE WHEN rtrim(headline, ' ') = '' THEN []::VARCHAR[]
                          ELSE string_split(rtrim(headline, ' '), ' ') END,
                     lambda t: NOT list_contains({sql_list()}, t)) AS tokens
  FROM split),
occurrences AS (SELECT feed, raw_lower, split, unnest(tokens) AS term FROM tokens),
counts AS (SELECT feed, raw_lower, split, term, count(*) AS cnt FROM occurrences GROUP BY feed, raw_lower, split, term),
n_train AS (SELECT count(*) AS n FROM tokens WHERE split = 'train'),
stats AS (SELECT term, CAST(sum(cnt) AS BIGINT) AS tf, count(*) AS df FROM counts WHERE split = 'train' GROUP BY term),
vocab AS (
  SELECT CAST(row_number() OVER (ORDER BY tf DESC, term) - 1 AS INTEGER) AS idx, term, tf, df,
         ln((n + 1)::DOUBLE / (df + 1)) AS idf
  FROM stats, n_train ORDER BY tf DESC, term LIMIT {VOCABULARY_SIZE})
"""

HEADLINE_TOKENS_SQL = "WITH " + _TOKENS_SQL + "SELECT feed, raw_lower, split, label, tokens FROM tokens"

HEADLINE_VOCABULARY_SQL = "WITH " + _TOKENS_SQL + "SELECT idx, term, tf, df, idf FROM vocab"

HEADLINE_TOP_TERMS_SQL = "WITH " + _TOKENS_SQL + "SELECT idx, term, tf FROM vocab WHERE idx BETWEEN 1 AND 10"

HEADLINE_TFIDF_SQL = "WITH " + _TOKENS_SQL + """
SELECT c.feed, c.raw_lower, c.split, c.term, CAST(c.cnt AS BIGINT) AS count, c.cnt * v.idf AS value
FROM counts c JOIN vocab v ON v.term = c.term
"""

# Weighted multinomial naive Bayes in closed form (smoothing 3, two classes).
HEADLINE_NAIVE_BAYES_SQL = "WITH " + _TOKENS_SQL + """,
class_counts AS (SELECT count_if(label = 1) AS n1, count_if(label = 0) AS n0, count(*) AS n FROM tokens WHERE split = 'train'),
train_docs AS (
  SELECT t.feed, t.raw_lower, t.label, CASE WHEN t.label = 1 THEN c.n0 / c.n ELSE c.n1 / c.n END AS weight
  FROM tokens t, class_counts c WHERE t.split = 'train'),
x AS (SELECT c.feed, c.raw_lower, c.split, c.term, c.cnt * v.idf AS x FROM counts c JOIN vocab v ON v.term = c.term),
class_weight AS (
  SELECT 1 AS label, (n1 * n0)::DOUBLE / n AS wc FROM class_counts WHERE n1 > 0
  UNION ALL SELECT 0, (n0 * n1)::DOUBLE / n FROM class_counts WHERE n0 > 0),
all_weight AS (SELECT sum(wc) AS w FROM class_weight),
class_term AS (
  SELECT d.label, x.term, sum(d.weight * x.x) AS s
  FROM x JOIN train_docs d ON d.feed = x.feed AND d.raw_lower = x.raw_lower GROUP BY d.label, x.term),
class_total AS (SELECT label, sum(s) AS sc FROM class_term GROUP BY label),
vocab_size AS (SELECT count(*) AS v FROM vocab),
classes AS (SELECT 0 AS label UNION ALL SELECT 1),
theta AS (
  SELECT c.label, v.term, ln((coalesce(ct.s, 0) + 3) / (coalesce(tt.sc, 0) + vs.v * 3)) AS th
  FROM classes c CROSS JOIN vocab v CROSS JOIN vocab_size vs
  LEFT JOIN class_term ct ON ct.label = c.label AND ct.term = v.term
  LEFT JOIN class_total tt ON tt.label = c.label),
prior AS (
  SELECT c.label, ln((coalesce(cw.wc, 0) + 3) / (aw.w + 6)) AS pr
  FROM classes c CROSS JOIN all_weight aw LEFT JOIN class_weight cw ON cw.label = c.label),
dot AS (
  SELECT x.feed, x.raw_lower, sum(x.x * t1.th) - sum(x.x * t0.th) AS d
  FROM x JOIN theta t1 ON t1.label = 1 AND t1.term = x.term JOIN theta t0 ON t0.label = 0 AND t0.term = x.term
  WHERE x.split = 'test' GROUP BY x.feed, x.raw_lower),
scored AS (
  SELECT t.feed, t.raw_lower, t.label, (p1.pr - p0.pr) + coalesce(d.d, 0) AS margin
  FROM tokens t LEFT JOIN dot d ON d.feed = t.feed AND d.raw_lower = t.raw_lower
  CROSS JOIN (SELECT pr FROM prior WHERE label = 1) p1 CROSS JOIN (SELECT pr FROM prior WHERE label = 0) p0
  WHERE t.split = 'test')
SELECT feed, raw_lower, label, CASE WHEN margin > 0 THEN 1 ELSE 0 END AS prediction, margin FROM scored
"""

HEADLINE_TERM_LOG_ODDS_SQL = HEADLINE_NAIVE_BAYES_SQL.split("dot AS (")[0].rstrip().rstrip(",") + """
SELECT v.idx, v.term, v.tf, t1.th - t0.th AS log_odds
FROM vocab v JOIN theta t1 ON t1.label = 1 AND t1.term = v.term JOIN theta t0 ON t0.label = 0 AND t0.term = v.term
"""

CLEAN_HEADLINES_SQL = "WITH " + _SPLIT_SQL + "SELECT feed, raw_lower, headline, label FROM split"

INGEST_HEADLINE_FEEDS_SQL = """
SELECT article_id, feed, headline, CASE feed WHEN 'climate' THEN 1 ELSE 0 END AS label
FROM news_headlines WHERE feed IN ('climate', 'general')
"""

DEDUPE_HEADLINE_STREAM_SQL = """
SELECT feed, raw_lower, article_id, ingested_at FROM (
  SELECT feed, lower(headline) AS raw_lower, article_id, ingested_at,
         row_number() OVER (PARTITION BY feed, lower(headline) ORDER BY ingested_at, article_id) AS rn
  FROM news_headlines WHERE headline IS NOT NULL)
WHERE rn = 1
"""

# Every arriving row of a known feed with a non-empty cleaned text, scored by the
# closed-form model above (repeated rows are scored each time they arrive).
SCORE_HEADLINE_STREAM_SQL = HEADLINE_NAIVE_BAYES_SQL.split("dot AS (")[0].rstrip().rstrip(",") + f""",
arrivals AS (
  SELECT row_number() OVER () AS rid, article_id, feed,
         regexp_replace(regexp_replace(lower(headline), '[^a-zA-Z ]', '', 'g'), '\\b[a-zA-Z]{{1,2}}\\b', '', 'g') AS headline,
         CASE feed WHEN 'climate' THEN 1 ELSE 0 END AS label
  FROM news_headlines WHERE feed IN ('climate', 'general')),
kept AS (SELECT * FROM arrivals WHERE headline IS NOT NULL AND headline <> ''),
arrival_tokens AS (
  SELECT rid, list_filter(CASE WHEN rtrim(headline, ' ') = '' THEN []::VARCHAR[]
                               ELSE string_split(rtrim(headline, ' '), ' ') END,
                          lambda t: NOT list_contains({sql_list()}, t)) AS tokens
  FROM kept),
arrival_terms AS (SELECT rid, unnest(tokens) AS term FROM arrival_tokens),
arrival_x AS (
  SELECT a.rid, a.term, count(*) * any_value(v.idf) AS x
  FROM arrival_terms a JOIN vocab v ON v.term = a.term GROUP BY a.rid, a.term),
arrival_dot AS (
  SELECT x.rid, sum(x.x * t1.th) - sum(x.x * t0.th) AS d
  FROM arrival_x x JOIN theta t1 ON t1.label = 1 AND t1.term = x.term JOIN theta t0 ON t0.label = 0 AND t0.term = x.term
  GROUP BY x.rid)
SELECT k.article_id, k.feed, k.headline, k.label,
       CASE WHEN (p1.pr - p0.pr) + coalesce(d.d, 0) > 0 THEN 1 ELSE 0 END AS prediction
FROM kept k LEFT JOIN arrival_dot d ON d.rid = k.rid
CROSS JOIN (SELECT pr FROM prior WHERE label = 1) p1 CROSS JOIN (SELECT pr FROM prior WHERE label = 0) p0
"""
