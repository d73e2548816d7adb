import datetime as dt
import random

from post_analytics.plans.streams import author_sessions
from tests.rows import T0, status, statuses

MINUTE = dt.timedelta(minutes=1)


def _land(spark, folder, rows):
    statuses(spark, rows).write.mode("append").parquet(f"{folder}/statuses.parquet")


def _sessions(rows):
    """Sessions by a walk over each author's rows."""
    found = []
    for user in {r[1][0] for r in rows} - {None}:
        own = sorted((r[6], r[0]) for r in rows if r[1][0] == user)
        current = [own[0]]
        for row in own[1:]:
            if row[0] - current[-1][0] >= 30 * MINUTE:
                found.append((user, current))
                current = []
            current.append(row)
        found.append((user, current))
    return sorted((user, s[0][0], s[-1][0], len({i for _, i in s})) for user, s in found)


def test_sessions_do_not_depend_on_when_rows_arrive(spark, scratch):
    chance = random.Random(8)
    # Ids repeat, also at other times.
    rows = [status(chance.randrange(150), user=chance.choice([None, 1, 1, 1, 2, 3]), received=T0 + chance.randrange(4_000) * MINUTE) for _ in range(300)]
    edge = [status(900 + i, user=9, received=T0 + m * MINUTE) for i, m in enumerate((0, 29, 59, 88, 117))]
    rows += edge
    chance.shuffle(rows)
    for part in (rows[:100], rows[100:200], rows[150:]):
        _land(spark, scratch, part)
        result = author_sessions(spark, scratch, f"{scratch}/parts", f"{scratch}/progress")
    found = sorted((r.user_id, *(t.astimezone(dt.timezone.utc) for t in (r.session_start, r.session_end)), r.posts) for r in result.collect())
    assert found == _sessions(rows)
    assert [f[3] for f in found if f[0] == 9] == [2, 3]


def test_a_late_row_joins_two_sessions_and_a_restart_counts_nothing_twice(spark, scratch):
    def run():
        return [r.posts for r in author_sessions(spark, scratch, f"{scratch}/parts", f"{scratch}/progress").orderBy("session_start").collect()]

    _land(spark, scratch, [status(1), status(2, received=T0 + 50 * MINUTE)])
    assert run() == [1, 1] == run()
    _land(spark, scratch, [status(3, received=T0 + 25 * MINUTE)])
    assert run() == [3] == run()
