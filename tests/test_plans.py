"""Plan-level properties: partition invariance, training-only fitting, native execution."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F
from verdigris.plans import headlines as hl


def rounded(rows):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)


def test_test_rows_never_shape_the_model(spark, small_dir):
    tokens = hl.prepared(spark, small_dir)
    only_train = tokens.where(F.col("split") == "train")
    assert sorted(hl.vocabulary(tokens).collect()) == sorted(hl.vocabulary(only_train).collect())
    assert sorted(hl.class_weight_table(tokens).collect()) == sorted(hl.class_weight_table(only_train).collect())
