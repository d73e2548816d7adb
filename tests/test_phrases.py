import datetime as dt
import math
import os
import random
from collections import Counter, defaultdict

import pytest

from post_analytics.operators.phrases import phrases
from post_analytics.plans import words
from tests.compare import duckdb_rows
from tests.rows import T0, status, statuses

POSTS = "user_id bigint, text string"


def _score(pairs, pair):
    """The log-likelihood ratio from the four plain counts."""
    n, score = len(pairs), 0.0
    for a in (True, False):
        for b in (True, False):
            seen = sum((x == pair[0]) == a and (y == pair[1]) == b for x, y in pairs)
            expected = sum((x == pair[0]) == a for x, _ in pairs) * sum((y == pair[1]) == b for _, y in pairs) / n
            score += 2 * seen * math.log(seen / expected) if seen else 0.0
    return score


def test_phrases_match_counting_every_pair(spark):
    chance = random.Random(4)
    vocabulary = ["Good\tmorning", "good  MORNING ", "a", "b", "É", "x x x", "new york"]
    rows = [(chance.choice([None, 1, 2, 3, 4]), " ".join(chance.choices(vocabulary, k=4))) for _ in range(120)]
    rows += [(5, None), (5, ""), (5, " "), (5, "alone")]
    pairs, authors = [], defaultdict(set)
    for user, text in rows:
        said = (text or "").lower().split()
        for pair in zip(said, said[1:]):
            pairs.append(pair)
            authors[pair] |= {user} - {None}
    first, second = Counter(a for a, _ in pairs), Counter(b for _, b in pairs)
    want = {}
    for pair, c in Counter(pairs).items():
        expected = first[pair[0]] * second[pair[1]] / len(pairs)
        if c > expected and len(authors[pair]) >= 3 and _score(pairs, pair) >= 2:
            want[pair] = (c, len(authors[pair]), pytest.approx(expected), pytest.approx(_score(pairs, pair)))
    found = phrases(spark.createDataFrame(rows, POSTS), 3, 2.0).collect()
    assert {(r.word1, r.word2): (r.c, r.authors, r.expected, r.score) for r in found} == want
    assert ("good", "morning") in want and ("new", "york") in want


def test_one_account_makes_no_phrase_and_repeats_count_once(spark, scratch):
    rows = [status(i, user=i % 6, text="kind regards", received=T0) for i in range(12)]
    rows += [status(100 + i, user=50, text="buy now", received=T0) for i in range(40)]
    later = [status(i, user=i % 6, text="kind regards", received=T0 + dt.timedelta(hours=1)) for i in range(12)]
    statuses(spark, rows + later + rows).write.parquet(f"{scratch}/statuses.parquet")
    assert [(r.word1, r.word2, r.c, r.authors) for r in words.phrases(spark, scratch).collect()] == [("kind", "regards", 12, 6)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_phrases_of_all_posts_match_reference_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.exists(os.path.join(path, "statuses.parquet")):
        pytest.skip(f"no {folder} table set")
    found = {tuple(r)[:4]: (r.expected, r.score) for r in words.phrases(spark, path).collect()}
    # The statement sums up large logarithms, which costs it the last digits.
    assert found == {r[:4]: pytest.approx(r[4:], rel=1e-9) for r in duckdb_rows(path, words.PHRASE_SCORES_SQL)[1]}


def test_no_posts_have_no_phrases(spark):
    assert phrases(spark.createDataFrame([], POSTS)).count() == 0
