"""Streams stopped and resumed: every row once, and the same result as the batch jobs."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from verdigris.operators import classifiers
from verdigris.operators.latest import UpsertTable
from verdigris.plans import electricity as el
from verdigris.plans import footprints as fp
from verdigris.plans import headlines as hl
from verdigris.streaming import footprints as fs
from verdigris.streaming import headlines as hs
from verdigris.streaming import patents as ps
from verdigris.streaming import revisions as rs
from verdigris.streaming.compaction import compact_current_tables


def split_table(src_dir, name, parts):
    """Copy a table into a folder of ``parts`` files; return the folder and a function adding the rest."""
    table = pq.read_table(f"{src_dir}/{name}.parquet")
    root = tempfile.mkdtemp(prefix="stream-src-")
    folder = f"{root}/{name}.parquet"
    os.makedirs(folder)
    size = -(-table.num_rows // parts)
    chunks = [table.slice(i * size, size) for i in range(parts)]

    def add(i):
        pq.write_table(chunks[i], f"{folder}/part-{i:03d}.parquet")

    add(0)
    return root, add


def run_twice(spark, src_dir, name, job, **paths):
    root, add = split_table(src_dir, name, 3)
    state = tempfile.mkdtemp(prefix="stream-state-")
    kwargs = {k: f"{state}/{v}" for k, v in paths.items()}
    job(spark, root, **kwargs)
    add(1)
    add(2)
    job(spark, root, **kwargs)
    return job(spark, root, **kwargs)


def test_latest_footprint_stream(spark, small_dir):
    got = run_twice(spark, small_dir, "footprint_answers", fs.latest_footprint_per_respondent,
                    table_path="table", checkpoint="ck")
    batch = fp.latest_footprint_per_respondent(spark, small_dir)
    assert sorted(got.collect()) == sorted(batch.collect())


def test_region_stream(spark, small_dir):
    got = run_twice(spark, small_dir, "footprint_answers", fs.footprint_stream_by_region,
                    sink_path="sink", checkpoint="ck")
    assessed = fp.assess(fp.read_answers(spark, small_dir))
    total = F.when(F.col("valid"), F.col("total"))
    expected = assessed.groupBy("region_code").agg(
        F.count("*").alias("n_answers"), F.count_if("valid").alias("n_valid"),
        F.sum(total).alias("sum_total"), F.avg(total).alias("avg_total"))
    g = {r["region_code"]: r for r in got.collect()}
    e = {r["region_code"]: r for r in expected.collect()}
    assert set(g) == set(e)
    for k in e:
        assert g[k]["n_answers"] == e[k]["n_answers"] and g[k]["n_valid"] == e[k]["n_valid"]
        assert g[k]["sum_total"] == pytest.approx(e[k]["sum_total"])


def test_revision_stream(spark, small_dir):
    got = run_twice(spark, small_dir, "power_responses", rs.merge_electricity_revisions,
                    table_path="table", checkpoint="ck")
    batch = el.merge_electricity_revisions(spark, small_dir)
    assert sorted(got.collect()) == sorted(batch.collect())


def test_dedupe_stream(spark, small_dir):
    got = run_twice(spark, small_dir, "news_headlines", hs.dedupe_headline_stream,
                    table_path="table", checkpoint="ck")
    news = spark.read.parquet(f"{small_dir}/news_headlines.parquet").where("headline is not null")
    expected = news.select("feed", F.lower("headline").alias("raw_lower"), "article_id", "ingested_at")
    firsts = expected.groupBy("feed", "raw_lower").agg(F.min(F.struct("ingested_at", "article_id")).alias("m"))
    want = sorted((r["feed"], r["raw_lower"], r["m"]["article_id"], r["m"]["ingested_at"]) for r in firsts.collect())
    assert sorted(tuple(r) for r in got.collect()) == want


def test_score_stream_resumes_without_repeats(spark, small_dir):
    root, add = split_table(small_dir, "news_headlines", 3)
    state = tempfile.mkdtemp(prefix="stream-state-")
    args = dict(sink_path=f"{state}/sink", checkpoint=f"{state}/ck", source_dir=root)
    hs.score_headline_stream(spark, small_dir, **args)
    add(1)
    add(2)
    got = hs.score_headline_stream(spark, small_dir, **args)
    news = spark.read.parquet(f"{small_dir}/news_headlines.parquet")
    cleaned = news.where(F.col("feed").isin(*hl.FEED_LABELS)).select(
        "article_id", hl.clean_headline(F.lower("headline")).alias("h")).where("h is not null and h != ''")
    assert got.count() == cleaned.count()
    assert got.select("article_id").distinct().count() == cleaned.select("article_id").distinct().count()
    # Predictions equal batch scoring of the same rows with the same model.
    vocab_model, model, prior = hs.fit_batch_scorer(spark, small_dir)
    batch = classifiers.score("naive_bayes", model, vocab_model.transform(hl.with_tokens(
        cleaned.withColumnRenamed("h", "headline"))), prior)
    want = sorted((r["article_id"], r["prediction"]) for r in batch.collect())
    assert sorted((r["article_id"], r["prediction"]) for r in got.collect()) == want


def test_patent_stream_assigns_every_record(spark, small_dir):
    root, add = split_table(small_dir, "patent_records", 2)
    state = tempfile.mkdtemp(prefix="stream-state-")
    args = dict(sink_path=f"{state}/sink", checkpoint=f"{state}/ck", source_dir=root)
    ps.assign_patent_topics_stream(spark, small_dir, **args)
    add(1)
    got = ps.assign_patent_topics_stream(spark, small_dir, **args).collect()
    ids = [r["record_id"] for r in got]
    assert len(ids) == len(set(ids)) == spark.read.parquet(f"{small_dir}/patent_records.parquet").count()
    assert {r["cluster"] for r in got} <= set(range(8))


def test_streams_on_empty_input(spark, small_dir):
    root = tempfile.mkdtemp(prefix="stream-empty-")
    for name in ("footprint_answers", "power_responses", "news_headlines"):
        table = pq.read_table(f"{small_dir}/{name}.parquet").slice(0, 0)
        os.makedirs(f"{root}/{name}.parquet")
        pq.write_table(table, f"{root}/{name}.parquet/part-000.parquet")
    assert fs.latest_footprint_per_respondent(spark, root).count() == 0
    assert fs.footprint_stream_by_region(spark, root).count() == 0
    assert rs.merge_electricity_revisions(spark, root).count() == 0
    assert hs.dedupe_headline_stream(spark, root).count() == 0
    assert {tuple(r)[1:] for r in compact_current_tables(spark, root).collect()} == {(0, 0, None)}


def test_new_checkpoint_on_an_old_table(spark, small_dir):
    root, add = split_table(small_dir, "power_responses", 2)
    state = tempfile.mkdtemp(prefix="stream-state-")
    rs.merge_electricity_revisions(spark, root, table_path=f"{state}/table", checkpoint=f"{state}/first")
    add(1)
    got = rs.merge_electricity_revisions(spark, root, table_path=f"{state}/table", checkpoint=f"{state}/second")
    assert sorted(got.collect()) == sorted(el.merge_electricity_revisions(spark, small_dir).collect())


def test_merges_add_up_and_replays_change_nothing(spark):
    path = tempfile.mkdtemp(prefix="upserts-") + "/table"
    table = UpsertTable(spark, path, ["k"], ["at"])
    assert table.current() is None
    rows = lambda *r: spark.createDataFrame(r, "k long, at long, v string")
    table.merge(rows((1, 1, "a"), (2, 5, "b")))
    table.merge(rows((1, 2, "c"), (2, 4, "d"), (3, 1, "e")), "second")
    table.merge(rows((1, 2, "c"), (2, 4, "d"), (3, 1, "e")), "second", only_better=True)
    assert sorted(map(tuple, table.current().collect())) == [(1, 2, "c"), (2, 5, "b"), (3, 1, "e")]
    assert spark.read.parquet(path).count() == 4


def test_region_totals_restart_with_a_new_checkpoint(spark, small_dir):
    state = tempfile.mkdtemp(prefix="stream-state-")
    first = fs.footprint_stream_by_region(spark, small_dir, sink_path=f"{state}/sink", checkpoint=f"{state}/a").collect()
    again = fs.footprint_stream_by_region(spark, small_dir, sink_path=f"{state}/sink", checkpoint=f"{state}/b").collect()
    assert {(r["region_code"], r["n_answers"]) for r in first} == {(r["region_code"], r["n_answers"]) for r in again}


def test_compaction_changes_nothing_for_readers(spark, small_dir):
    root, add = split_table(small_dir, "footprint_answers", 3)
    state = tempfile.mkdtemp(prefix="stream-state-")
    run = lambda: fs.update_respondents(spark, root, f"{state}/table", f"{state}/ck")
    rows = lambda table: sorted(map(str, table.current().collect()))
    stored = lambda: spark.read.parquet(f"{state}/table").count()
    run()
    add(1)
    table = run()
    before = rows(table)

    # A compaction that stops after it has stored the winners, before it notes what they replace.
    noted, table.replaced_path = table.replaced_path, f"{root}/footprint_answers.parquet/part-000.parquet/no-folder"
    with pytest.raises(Exception):
        table.compact()
    table.replaced_path = noted
    assert rows(table) == before and stored() > len(before)

    table.compact()
    assert rows(table) == before and table.live().count() == len(before)
    left = table.remove_replaced()
    # Only the merge of the first run is left to the owner of the storage.
    assert len(left) == 1 and rows(table) == before
    assert stored() == len(before) + spark.read.parquet(left[0]).count()
    files = sorted(os.listdir(f"{state}/table"))
    table.compact()
    assert sorted(os.listdir(f"{state}/table")) == files

    add(2)
    later = run()
    whole = fp.latest_footprint_per_respondent(spark, small_dir)
    assert sorted(later.current().select(*whole.columns).collect()) == sorted(whole.collect())


def test_rows_merged_again_after_a_compaction_count(spark):
    table = UpsertTable(spark, tempfile.mkdtemp(prefix="upserts-") + "/table", ["k"], ["at"])
    rows = lambda *r: spark.createDataFrame(r, "k long, at long")
    table.merge(rows((1, 1)), "first")
    table.merge(rows((2, 1)), "second")
    table.compact()
    table.merge(rows((1, 3)), "first")
    assert sorted(map(tuple, table.current().collect())) == [(1, 3), (2, 1)]
    table.compact()
    assert table.remove_replaced() == [] and spark.read.parquet(table.path).count() == 2


def test_compacted_tables_hold_what_their_queries_return(spark, small_dir):
    root = tempfile.mkdtemp(prefix="stream-state-")
    report = {r["table_name"]: r for r in compact_current_tables(spark, small_dir, root).collect()}
    for job, changed in ((rs.merge_electricity_revisions, "fetched_at"), (fs.latest_footprint_per_respondent, "submitted_at"),
                         (hs.dedupe_headline_stream, "ingested_at")):
        rows = job(spark, small_dir).agg(F.count("*"), F.max(changed)).first()
        r = report[job.__name__]
        assert (r["n_keys"], r["last_change"]) == tuple(rows) and r["n_stored"] == r["n_keys"]
    assert sorted(compact_current_tables(spark, small_dir, root).collect()) == sorted(report.values())
