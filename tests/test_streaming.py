"""Streaming jobs: final results equal the batch jobs, also across a restart."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from conftest import rows_of
from storefront import jobs
from storefront.operators.reviews import count_reviews_per_business
from storefront.plans import profiling, reports
from storefront.sources import jsonlines, tables
from storefront.streaming import reviews as sr


def _split_copy(src, dest_dir, name, parts):
    """Copy a table into ``parts`` files, so a stream can take them one at a time."""
    table = pq.read_table(src)
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = os.path.join(dest_dir, f"{name}-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _landing(tmp_path, folder, table, parts=2):
    staging = tmp_path / "staging"
    landing = tmp_path / "landing"
    staging.mkdir()
    landing.mkdir()
    files = _split_copy(os.path.join(folder, f"{table}.parquet"), str(staging), table, parts)
    return landing, files


def test_counts_and_histogram_resume_without_double_counting(spark, sf_small, tmp_path):
    landing, files = _landing(tmp_path, sf_small, "reviews")
    out, ckpt = str(tmp_path / "counts"), str(tmp_path / "ckpt")
    hist_out, hist_ckpt = str(tmp_path / "hist"), str(tmp_path / "hist_ckpt")
    for path in files:
        os.replace(path, landing / os.path.basename(path))
        stream = sr.read_stream(spark, str(landing), sr.REVIEW_SCHEMA)
        sr._run(sr.start_cool_review_counts(stream, out, ckpt, available_now=True))
        sr._run(sr.start_vote_histogram(stream, hist_out, hist_ckpt, available_now=True))
    batch = tables.reviews(spark, sf_small)
    assert rows_of(sr.cool_review_counts(spark, out)) == rows_of(count_reviews_per_business(batch))
    assert rows_of(sr.vote_histogram_table(spark, hist_out)) == rows_of(profiling.vote_histogram(spark, batch))


def test_coolest_stream_matches_batch_after_restart(spark, sf_small, tmp_path):
    landing, files = _landing(tmp_path, sf_small, "reviews", parts=3)
    businesses = tables.businesses(spark, sf_small)
    out, ckpt = str(tmp_path / "coolest"), str(tmp_path / "ckpt")
    for path in files:
        os.replace(path, landing / os.path.basename(path))
        stream = sr.read_stream(spark, str(landing), sr.REVIEW_SCHEMA)
        sr._run(sr.start_coolest_closed_sunday(businesses, stream, out, ckpt, available_now=True))
    want = rows_of(reports.report_coolest_closed_sunday(businesses, tables.reviews(spark, sf_small)))
    assert rows_of(sr.current_coolest_closed_sunday(spark, businesses, out)) == want
    latest = spark.read.parquet(f"{out}/report").agg({"batch_id": "max"}).collect()[0][0]
    snapshot = spark.read.parquet(f"{out}/report/batch_id={latest}")
    assert rows_of(snapshot) == want


def test_ingestion_keeps_each_line_once(spark, sf_small, tmp_path):
    landing, files = _landing(tmp_path, sf_small, "review_lines")
    table, quarantine, ckpt = (str(tmp_path / x) for x in ("table", "quarantine", "ckpt"))
    for path in files:
        os.replace(path, landing / os.path.basename(path))
        stream = sr.read_stream(spark, str(landing), sr.LINES_SCHEMA)
        sr._run(sr.start_review_ingestion(stream, table, quarantine, ckpt, available_now=True))
    # Running again with nothing new must not add rows.
    stream = sr.read_stream(spark, str(landing), sr.LINES_SCHEMA)
    sr._run(sr.start_review_ingestion(stream, table, quarantine, ckpt, available_now=True))
    got = sr.read_batches(spark, table, "line_no bigint, " + sr.REVIEW_SCHEMA).drop("batch_id")
    want = jsonlines.scan_reviews(tables.review_lines(spark, sf_small))
    assert rows_of(got) == rows_of(want)
    lines = tables.review_lines(spark, sf_small).count()
    assert got.count() + spark.read.parquet(quarantine).count() == lines


def test_compacted_totals_match_batch(spark, sf_small, tmp_path):
    landing, files = _landing(tmp_path, sf_small, "reviews", parts=4)
    out, ckpt = str(tmp_path / "counts"), str(tmp_path / "ckpt")
    for path in files:
        os.replace(path, landing / os.path.basename(path))
        stream = sr.read_stream(spark, str(landing), sr.REVIEW_SCHEMA)
        sr._run(sr.start_cool_review_counts(stream, out, ckpt, available_now=True, compact_every=2))
    assert os.path.isdir(os.path.join(out, "snapshots"))
    batch = tables.reviews(spark, sf_small)
    assert rows_of(sr.cool_review_counts(spark, out)) == rows_of(count_reviews_per_business(batch))


@pytest.mark.parametrize("job, batch", [
    (sr.stream_cool_review_counts_job, jobs.count_reviews_per_business),
    (sr.stream_vote_histogram_job, jobs.vote_histogram),
    (sr.stream_report_coolest_closed_sunday_job, jobs.report_coolest_closed_sunday),
    (sr.stream_scan_reviews_job, jobs.scan_reviews),
])
def test_jobs_read_tables_of_part_files(spark, sf_tiny, tmp_path, job, batch):
    for table in ("businesses", "reviews", "review_lines"):
        (tmp_path / f"{table}.parquet").mkdir()
        _split_copy(os.path.join(sf_tiny, f"{table}.parquet"), str(tmp_path / f"{table}.parquet"), "part", 3)
    want = rows_of(batch(spark, sf_tiny))
    assert want
    assert rows_of(job(spark, str(tmp_path))) == want
    assert rows_of(job(spark, sf_tiny)) == want


def test_coolest_stream_follows_a_changed_listing(spark, tmp_path):
    schema = "business_id string, state string, city string, postal_code string, is_open int, hours map<string,string>"
    place = ("S", "C", "1", 1)
    landing, out, ckpt = (str(tmp_path / x) for x in ("landing", "out", "ckpt"))
    review = "review_id string, user_id string, business_id string, stars double, useful bigint, funny bigint, cool bigint, text string, date string"
    for sunday, ids in ((True, "aaab"), (False, "aabb")):
        hours = {"Sunday": "9:0-10:0"} if sunday else {}
        listing = spark.createDataFrame([("a", *place, hours), ("b", *place, {})], schema)
        spark.createDataFrame([("r", "u", x, 5.0, 0, 0, 1, "", "") for x in ids], review).coalesce(1).write.mode("append").parquet(landing)
        sr._run(sr.start_coolest_closed_sunday(listing, sr.read_stream(spark, landing, sr.REVIEW_SCHEMA), out, ckpt, available_now=True))
    assert rows_of(sr.current_coolest_closed_sunday(spark, listing, out)) == [("S", "C", "1", "a", 5)]


def test_folders_stay_few_over_many_batches(spark, tmp_path):
    made = []
    for batch in range(50):
        rows = spark.createDataFrame([("k", batch)], sr.COUNTS_SCHEMA).coalesce(1)
        sr.write_update(rows, batch, str(tmp_path), "business_id", "cool_reviews", sr.COUNTS_SCHEMA, 5, made)
    assert rows_of(sr.cool_review_counts(spark, str(tmp_path))) == [("k", 49)]
    assert len([x for part in ("updates", "snapshots") for x in os.listdir(tmp_path / part) if "=" in x]) <= 7
