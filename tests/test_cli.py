import os

from loupe.__main__ import jobs, main


def test_every_job_is_listed():
    names = jobs()
    assert len(names) >= 70
    assert {"avg_review_length_by_rating", "predict_topic", "stream_word_counts", "first_rider_per_day"} <= set(names)


def test_run_writes_result(spark, sf01, tmp_path):
    out = str(tmp_path / "median")
    assert main(["run", "median_rider_age", sf01, "--out", out]) == 0
    row = spark.read.parquet(out).first()
    assert row.n_trips > 0 and row.median_age > 0
    assert os.path.isdir(out)


def test_scale_settings_apply(spark):
    from loupe.session import SCALE_SQL_CONF, tune_for_scale

    before = {k: spark.conf.get(k, None) for k in SCALE_SQL_CONF}
    try:
        tune_for_scale(spark, {"spark.sql.shuffle.partitions": "16"})
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") in ("256m", str(256 * 1024 * 1024))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "16"
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
