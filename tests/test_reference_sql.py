"""Every job with reference SQL returns what the SQL states, on the small
table set and on the set with nulls, repeated rows and repeated keys."""

import os

import pytest

from post_analytics.plans import archive, evaluation, geo, landing, posts, streams, training, words
from tests.compare import assert_same

MODULES = (geo, posts, words, evaluation, archive, landing, training, streams)


def _pairs():
    for module in MODULES:
        for name in sorted(vars(module)):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = getattr(module, name[: -len("_SQL")].lower(), None)
                if job is not None:
                    yield pytest.param(job, getattr(module, name), id=f"{module.__name__.rsplit('.', 1)[1]}.{job.__name__}")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", list(_pairs()))
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    if not os.path.exists(os.path.join(path, "statuses.parquet")):
        pytest.skip(f"no {folder} table set")
    assert_same(job(spark, path), path, sql)


def test_stream_read_matches_batch_parse(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    assert_same(streams.status_stream_read(spark, path), path, landing.PARSE_STATUS_LINES_SQL)
