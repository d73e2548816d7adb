import json

from post_analytics.operators import models
from post_analytics.plans.streams import archive_to_model
from post_analytics.schemas import LEGACY_POST


def _line(i):
    # Made-up statuses: those with media say so.
    media = [{"id": i}] if i % 2 else []
    status = {"id": i, "user": {"id": i % 9}, "text": "look at my picture" if i % 2 else "just words here"}
    return json.dumps(status | {"timestamp_ms": str(i * 60_000), "coordinates": {"coordinates": [1.5, 2.5]}, "entities": {"media": media}})


def _land(spark, folder, ids):
    spark.createDataFrame([(_line(i),) for i in ids], "value string").coalesce(1).write.mode("append").text(folder)


def test_streamed_lines_and_legacy_folders_train_one_model(spark, scratch):
    legacy = [(1, 1_000 + i, "my picture" if i % 2 else "words", (2.5, 1.5), bool(i % 2)) for i in range(60)]
    for window in (300_000, 600_000):
        spark.createDataFrame(legacy, LEGACY_POST).write.parquet(f"{scratch}/windows/{window}.parquet")
    _land(spark, scratch + "/landed", range(100))
    places = {name: f"{scratch}/{name}" for name in ("landed", "windows", "table", "checkpoint", "consolidated", "model_path")}
    first = archive_to_model(spark, scratch, **places)
    assert first.count() == 220 and spark.read.parquet(places["consolidated"]).count() == 220
    _land(spark, places["landed"], range(100, 130))
    rows = archive_to_model(spark, scratch, **places).collect()
    assert len(rows) == 250 and sum(r.id < 130 for r in rows) == 130
    assert {r.prediction is None for r in rows if r.split == "train"} == {True}
    tested = [r for r in rows if r.split == "test"]
    assert all(r.prediction == float(r.has_media) for r in tested) and 30 < len(tested) < 130
    assert models.load_model(places["model_path"], require_tree=True)
    assert spark.read.parquet(places["model_path"] + "-report/metrics").first().accuracy == 1.0
