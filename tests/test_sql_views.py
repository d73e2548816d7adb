from post_analytics.operators import cells, words
from post_analytics.operators.posts import normalize_statuses
from post_analytics.plans.sql_views import sql_over_views
from post_analytics.sources.tables import read_media_scores, read_statuses


def test_answers_equal_the_operators(spark, data_root):
    folder = f"{data_root}/sf0.001"
    answers = {}
    for row in sql_over_views(spark, folder).collect():
        answers.setdefault(row.question, {})[row["item"]] = (row.n, round(row.share, 9))
    statuses = read_statuses(spark, folder)
    shares = cells.cell_share(normalize_statuses(statuses), 3).collect()
    assert answers["posts per cell"] == {r.geohash: (r.c, round(r.p, 9)) for r in shares}
    assert {w: n for w, (n, _) in answers["uses per word"].items()} == {
        r.word: r.c for r in words.word_counts(statuses).collect()
    }
    right = read_media_scores(spark, folder).where("label = prediction").count()
    assert answers["predictions by outcome"]["right"][0] == right
