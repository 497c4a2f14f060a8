"""Quality rules whose cutoffs are set on labelled documents with exact error bounds."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdigris.llm.words import NOT_SPACES, split_words
from verdigris.storage import materialize

#: Each rule is a value from 0 to 1; a document fails above the cutoff.
RULES = ("symbols", "repeated_lines", "repeated_words", "long_words")
#: Cutoffs are multiples of 1 / GRID.
GRID = 1000
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def text_measures(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules are made of; all are 0 for null.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal
    to an earlier one) and ``n_repeat_words`` (words inside a three-word window
    that the text holds twice or more).  Columns of these names are replaced.
    """
    given = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(given, "\n"), lambda line: line.rlike(NOT_SPACES))
    counted = df.withColumns({"_words": split_words(F.col(text)), "_lines": lines}).withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count(given, F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_bits": F.length(F.bin(F.size("_words"))),
        }
    )
    # A window is kept as one long: leading bits of its hash, then its position.
    # So one sort of longs brings equal windows together.
    shift = lambda name, value: F.call_function(name, value, F.col("_bits"))
    window = lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(3)])
    packed = F.when(
        F.col("n_words") > 3,
        F.sort_array(F.transform(F.sequence(F.lit(0), F.size("_words") - 3), lambda i: shift("shiftleft", window(i)).bitwiseOR(i.cast("long")))),
    )
    same = lambda x, y: F.coalesce(shift("shiftright", x) == shift("shiftright", y), F.lit(False))
    twice = F.filter("_windows", lambda x, i: (i > 0) & same(x, F.get("_windows", F.greatest(i - 1, F.lit(0)))) | same(x, F.get("_windows", i + 1)))
    position = lambda x: x.bitwiseAND(shift("shiftleft", F.lit(1).cast("long")) - 1)
    covered = F.aggregate(
        F.transform("_starts", lambda at, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get("_starts", i + 1) - at, F.lit(3).cast("long")))),
        F.lit(0).cast("long"),
        lambda total, x: total + x,
    )
    return (
        counted.withColumn("_windows", packed)
        .withColumn("_twice", twice)
        .withColumn("_starts", F.sort_array(F.transform("_twice", position)))
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long")))
        .drop("_words", "_lines", "_bits", "_windows", "_twice", "_starts")
    )


def base_failed() -> Column:
    """Too short, or more than half of the words repeated."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def stratum() -> Column:
    """Documents are judged among those of like length: 0 below 200 words, 1 below 1,000, then 2."""
    return F.when(F.col("n_words") < 200, 0).when(F.col("n_words") < 1000, 1).otherwise(2)


def _values() -> dict[str, Column]:
    share = lambda x, of: F.coalesce(F.try_divide(F.col(x), F.col(of)), F.lit(0.0))
    return {
        "symbols": F.least(share("n_symbols", "n_words"), F.lit(1.0)),
        "repeated_lines": share("n_dup_lines", "n_lines"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "long_words": 1 - F.coalesce(F.try_divide(F.col("n_words"), F.col("word_chars")), F.lit(1.0)),
    }


def rule_cutoffs(measured: DataFrame, labels: DataFrame, key: str = "doc_id", max_rejected: float = 0.02, risk: float = 0.05, gain: float = 5.0) -> DataFrame:
    """Choose a cutoff for every rule and stratum: rows (stratum, rule, cutoff).

    ``labels`` has ``key`` and ``quality`` (1 good, 0 bad); several labels of one
    key count as their smallest, null keys and labels don't count.  With
    probability 1 - ``risk``, all cutoffs together reject at most
    ``max_rejected`` of the good documents of every stratum; each stratum bears a
    third of the risk.

    Cutoffs are lowered in turn, in the order of ``RULES``, each time to the next
    labelled good document.  After m such steps, whatever rules they fell to, the
    rejected share of all good documents is no larger than the m-th smallest of n
    uniform numbers (Tukey's equivalent blocks).  So a stratum may take one step
    more than the exact binomial distribution permits failures.  A rule whose
    cutoff is 0 leaves its turns to the others.  With the default limits the first
    step needs 203 labelled good documents, and the fourth 464.

    Among the permitted cutoffs the lowest wins that rejects at least ``gain``
    times as large a share of bad documents as of good ones; without one, the
    rule has no cutoff there.  Only counts on the grid of cutoffs are sorted.
    """
    truth = labels.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("quality").alias("_good")).where("_good is not null")
    judged = measured.where(~base_failed()).select(F.col(key), stratum().alias("stratum"), F.explode(F.map_from_arrays(
        F.array(*map(F.lit, RULES)), F.array(*[F.ceil(_values()[r] * GRID).cast("int") for r in RULES]))).alias("rule", "step"))
    steps = judged.join(truth, key).groupBy("stratum", "rule", "step").agg(
        F.sum(F.col("_good").cast("long")).alias("good"), F.sum(1 - F.col("_good").cast("long")).alias("bad"))
    of = Window.partitionBy("stratum", "rule")
    above = of.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)
    # Lowering a rule's cutoff to 0 takes one turn more than it has good documents above 0.
    turns = [(F.sum(F.when((F.col("rule") == r) & (F.col("step") > 0), F.col("good")).otherwise(0)) + 1).alias(f"_{r}") for r in RULES]
    totals = steps.groupBy("stratum").agg(F.sum(F.when(F.col("rule") == RULES[0], F.col("good"))).alias("n"), *turns)
    totals = totals.withColumn("allowed", permitted_failures(F.col("n"), max_rejected, risk / 3) + 1).drop("n")
    turn = F.array_position(F.array(*map(F.lit, RULES)), F.col("rule"))
    taken = [F.least(F.col(f"_{r}"), F.col("good_above") + (turn > i).cast("long")) for i, r in enumerate(RULES)]
    return (
        steps.withColumns({"good_above": F.coalesce(F.sum("good").over(above), F.lit(0)), "bad_above": F.coalesce(F.sum("bad").over(above), F.lit(0)),
                           "all_good": F.sum("good").over(of), "all_bad": F.sum("bad").over(of)})
        .join(totals, "stratum")
        .where((reduce(Column.__add__, taken) <= F.col("allowed")) & (F.col("bad_above") > 0))
        .where(F.col("bad_above") * F.col("all_good") >= gain * F.col("good_above") * F.col("all_bad"))
        .groupBy("stratum", "rule").agg((F.min("step") / GRID).alias("cutoff"))
    )


def permitted_failures(n: Column, rate: float, risk: float) -> Column:
    """The largest k with P(Binomial(n, rate) <= k) <= risk, or -1 if there is none.

    The probabilities are summed term by term from k = 0, each from the one
    before in logarithms, and never further than the mean n * rate, where the
    sum is near one half.
    """
    first = n * math.log1p(-rate)
    odds = math.log(rate) - math.log1p(-rate)
    start = F.struct(first.cast("double").alias("term"), F.exp(first).alias("total"), F.when(F.exp(first) <= risk, 0).otherwise(-1).cast("long").alias("k"))

    def add(state: Column, k: Column) -> Column:
        term = state["term"] + F.log((n - k + 1) / k) + odds
        total = state["total"] + F.exp(term)
        return F.struct(term.alias("term"), total.alias("total"), F.when(total <= risk, k).otherwise(state["k"]).cast("long").alias("k"))

    upto = F.filter(F.sequence(F.lit(0).cast("long"), F.ceil(n * rate).cast("long")), lambda k: k > 0)
    return F.aggregate(upto, start, add, lambda state: state["k"])


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``failed_rules`` and ``kept`` to rows of ``text_measures``.

    ``cutoffs`` has at most one row for each of three strata and four rules and is broadcast.
    """
    limits = F.broadcast(cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("_limits"))
                         .withColumnRenamed("stratum", "_stratum"))
    above = [F.when(F.ceil(value * GRID) / GRID > F.col("_limits")[rule], F.lit(rule)) for rule, value in _values().items()]
    return (
        measured.join(limits, stratum() == F.col("_stratum"), "left")
        .withColumns({"base_failed": base_failed(), "failed_rules": F.array_compact(F.array(*above))})
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("_stratum", "_limits")
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass the base checks and all rules, with their own columns.

    Cutoffs come from a narrow table of measures; the texts themselves are only filtered.
    """
    measured = materialize(text_measures(docs.select(key, text), text).drop(text), "text-measures")
    cutoffs = materialize(rule_cutoffs(measured, labels, key), "cutoffs")
    whole = docs.select(F.struct(*docs.columns).alias("_doc"), F.col(text).alias("_text"))
    # A filter on a computed column is moved below the projections, which would
    # repeat all measures inside it; a filter that needs a row number stays here.
    judged = judge(text_measures(whole, "_text"), cutoffs).withColumn("_at", F.monotonically_increasing_id())
    return judged.where("kept and _at >= 0").select("_doc.*")
