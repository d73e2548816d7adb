from post_analytics import cli


def test_every_job_is_listed():
    names = cli.jobs()
    for name in ("cell_heatmap", "train_media_tree", "stream_word_counts", "parse_status_lines", "sql_over_views"):
        assert name in names


def test_run_a_job_to_parquet(spark, data_root, scratch):
    cli.main(["top_cells", f"{data_root}/sf0.001", "--set", "k=5", "--out", f"{scratch}/top"])
    rows = spark.read.parquet(f"{scratch}/top").collect()
    assert len(rows) == 5 and rows[0].rank >= 1

