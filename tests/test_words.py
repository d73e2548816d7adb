def test_exploration_registers_word_view(spark, data_root):
    from post_analytics.plans import words
    from post_analytics.sources.archive import consolidated_to_posts
    from post_analytics.sources.tables import read_archive_windows

    report = words.explore(consolidated_to_posts(read_archive_windows(spark, f"{data_root}/sf0.001")))
    assert report.text_rows == read_archive_windows(spark, f"{data_root}/sf0.001").count()
    top = spark.sql("SELECT word, sum(cnt) AS c FROM words GROUP BY word ORDER BY c DESC, word LIMIT 1").first()
    assert top.c == report.top_words.orderBy("rank", "word").first().c
    assert {r.column_name for r in report.numeric_profile.collect()} == {"user_id", "id"}
