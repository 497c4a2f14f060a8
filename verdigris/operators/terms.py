"""Term statistics, vocabularies and TF-IDF features over token arrays.

Corpus statistics (total occurrences ``tf`` and document frequency ``df``) are
one aggregation by term that combines on the map side, so the shuffle carries
each task's distinct terms and never one row for each term of each document.
A vocabulary is capped by construction (``size`` terms), so it is the only
thing that reaches the driver: it is handed to ``CountVectorizerModel`` and
``IDF`` weights as model parameters, and features are then computed row by row
on executors without any further shuffle.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def term_stats(docs: DataFrame, tokens: str = "tokens") -> DataFrame:
    """``(term, tf, df)``: occurrences of each term, and documents (rows) that hold it.

    Every token gives one occurrence and every distinct token of a row one
    document, so a single aggregation by term counts both.
    """
    def entry(tf: int, df: int):
        return lambda t: F.struct(t.alias("term"), F.lit(tf).cast("long").alias("tf"), F.lit(df).cast("long").alias("df"))

    entries = F.concat(F.transform(tokens, entry(1, 0)), F.transform(F.array_distinct(tokens), entry(0, 1)))
    return docs.select(F.inline(entries)).groupBy("term").agg(F.sum("tf").alias("tf"), F.sum("df").alias("df"))


def most_frequent(stats: DataFrame, size: int) -> DataFrame:
    """The ``size`` terms of largest ``tf``, ties by term ascending (byte order).

    Planned as a per-partition top-k followed by a merge of at most
    ``size`` rows per partition.
    """
    return stats.orderBy(F.desc("tf"), F.asc("term")).limit(size)


def numbered(vocab: DataFrame, *order) -> DataFrame:
    """Add a 0-based ``idx`` in the given order; ``vocab`` is a capped vocabulary."""
    return vocab.withColumn("idx", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))


def smoothed_idf(n_docs, df_col, plus_one: bool = False):
    """``ln((n + 1) / (df + 1))``, plus one for the smoothed form."""
    idf = F.log((F.lit(n_docs).cast("double") + 1.0) / (F.col(df_col) + 1.0))
    return idf + 1.0 if plus_one else idf


class VocabularyModel:
    """A fixed vocabulary with idf weights, applied to token arrays on executors."""

    def __init__(self, terms, idf, normalize: bool = False):
        self.terms = list(terms)
        self.idf = [float(x) for x in idf]
        self.normalize = normalize

    @classmethod
    def from_frame(cls, vocab: DataFrame, normalize: bool = False) -> "VocabularyModel":
        rows = vocab.select("idx", "term", "idf").orderBy("idx").collect()
        return cls([r["term"] for r in rows], [r["idf"] for r in rows], normalize)

    @classmethod
    def load(cls, spark: SparkSession, path: str, normalize: bool = False) -> "VocabularyModel":
        """Read a vocabulary written by ``save``."""
        return cls.from_frame(spark.read.schema("idx int, term string, idf double").parquet(path), normalize)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write ``(idx, term, idf)`` to a new folder."""
        rows = [(i, t, w) for i, (t, w) in enumerate(zip(self.terms, self.idf))]
        spark.createDataFrame(rows, "idx int, term string, idf double").coalesce(1).write.parquet(path)

    def transform(self, docs: DataFrame, tokens: str = "tokens", output: str = "features") -> DataFrame:
        """Add a sparse TF-IDF vector column; unknown tokens are ignored.

        An empty vocabulary gives every row a zero vector of length 1.
        """
        if not self.terms:
            return docs.withColumn(output, array_to_vector(F.array(F.lit(0.0))))
        return self._with_counts(docs, tokens, output).drop("_counts")

    def long_form(self, docs: DataFrame, keys, tokens: str = "tokens") -> DataFrame:
        """``(*keys, term, count, value)``: the non-zero counts of each row with their TF-IDF values.

        Counts, weights and lengths are computed on the row and then exploded,
        so nothing is shuffled; the vocabulary is broadcast to name the terms.
        """
        if not self.terms:
            return docs.select(*keys, F.lit("").alias("term"), F.lit(0).cast("long").alias("count"), F.lit(0.0).alias("value")).limit(0)
        names = docs.sparkSession.createDataFrame(list(enumerate(self.terms)), "idx int, term string")
        counts, values = F.unwrap_udt("_counts"), F.unwrap_udt("_values")
        vectors = self._with_counts(docs, tokens, "_values").select(
            *keys, counts["indices"].alias("idx"), counts["values"].alias("count"), values["values"].alias("value")
        )
        flat = vectors.select(*keys, F.inline(F.arrays_zip("idx", "count", "value")))
        return flat.join(F.broadcast(names), "idx").select(*keys, "term", F.col("count").cast("long").alias("count"), "value")

    def _with_counts(self, docs: DataFrame, tokens: str, output: str) -> DataFrame:
        """Add the sparse vectors ``_counts`` and ``output``, which share their indices."""
        counter = CountVectorizerModel.from_vocabulary(self.terms, inputCol=tokens, outputCol="_counts")
        scaled = ElementwiseProduct(scalingVec=Vectors.dense(self.idf), inputCol="_counts",
                                    outputCol="_tfidf" if self.normalize else output)
        out = scaled.transform(counter.transform(docs))
        if self.normalize:
            out = Normalizer(p=2.0, inputCol="_tfidf", outputCol=output).transform(out).drop("_tfidf")
        return out
