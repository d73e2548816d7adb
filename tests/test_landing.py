import os

from post_analytics.sources.landing import lines_to_posts, parse_status_lines, reject_status_lines

# Made-up landed lines, including the kinds of damage a collector produces.
LINES = [
    '{"id":1,"user":{"id":2,"screen_name":"a"},"text":"caf\\u00e9","timestamp_ms":"1000",'
    '"coordinates":{"type":"Point","coordinates":[10.5,20.25]},"entities":{"media":[{"id":9}]}}',
    '{"id":3,"user":{"id":4},"text":"x","timestamp_ms":2000,"coordinates":null}',
    '{"id":5,"user":{"id":6},"created_at":"Mon Mar 02 00:29:16 +0000 2026","entities":{"hashtags":[]}}',
    '{"delete":{"status":{"id":1,"user_id":2}}}',
    '{"limit":{"track":5}}',
    '{"id":7,"user":{"id":8},"text":"cut sho',
    "",
    "\u0000\u0000{\"id\":9,\"user\":{\"id\":10}}",
    '{"id":"11","user":{"id":12}}',
    '{"id":13,"user":{}}',
    '{"id":14}',
    '{"id":15,"user":{"id":16}} xyz',
    '{"id":17,"user":{"id":18}}{"id":19,"user":{"id":20}}',
    '{"id":21,"user":{"id":22}},{"id":23,"user":{"id":24}}',
    "{'id':25,'user':{'id':26}}",
    '{"id":27,"user":{"id":28},"x":NaN}',
]


def _lines(spark):
    rows = [("landing/a.jsonl", i + 1, v) for i, v in enumerate(LINES)]
    return spark.createDataFrame(rows, "path string, line_no long, value string")


def test_parse_keeps_statuses_with_integer_ids(spark):
    parsed = {r.id: r for r in parse_status_lines(_lines(spark)).collect()}
    assert sorted(parsed) == [1, 3, 5]
    assert parsed[1].text == "café"
    assert parsed[1].coordinates == [10.5, 20.25]
    assert parsed[1].media_ids == [9]
    assert parsed[1].timestamp_ms == 1000
    assert parsed[3].timestamp_ms == 2000
    assert parsed[3].coordinates is None
    assert parsed[5].media_ids is None and parsed[5].text is None


def test_rejects_complete_the_input(spark):
    lines = _lines(spark)
    ok = {r.line_no for r in parse_status_lines(lines).collect()}
    bad = {r.line_no: r for r in reject_status_lines(lines).collect()}
    assert ok | set(bad) == set(range(1, len(LINES) + 1))
    assert not ok & set(bad)
    assert all(r.reason for r in bad.values())
    assert bad[8].value == LINES[7]


def test_post_time_falls_back_to_text_date(spark):
    posts = {r.id: r for r in lines_to_posts(_lines(spark)).collect()}
    assert str(posts[5].created_at) == "2026-03-02 00:29:16"
    assert posts[1].location.asDict() == {"latitude": 20.25, "longitude": 10.5}
    assert posts[1].has_media and not posts[5].has_media


def test_landed_text_files_stream(spark, scratch):
    from post_analytics.sources.landing import stream_landed_text
    from post_analytics.streaming.jobs import start_status_read
    from post_analytics.streaming.sinks import run_to_end

    os.makedirs(f"{scratch}/landing")
    with open(f"{scratch}/landing/a.jsonl", "w") as f:
        f.write("\n".join(LINES[:5]) + "\n")
    q = start_status_read(stream_landed_text(spark, f"{scratch}/landing"), f"{scratch}/out", f"{scratch}/ck", {"availableNow": True})
    run_to_end(q)
    assert sorted(r.id for r in spark.read.parquet(f"{scratch}/out").collect()) == [1, 3, 5]


def test_payload_without_file_columns(spark):
    payloads = spark.createDataFrame([(v,) for v in LINES], "value string")
    parsed = parse_status_lines(payloads).collect()
    assert sorted(r.id for r in parsed) == [1, 3, 5]
    assert all(r.path is None and r.line_no is None for r in parsed)


def test_times_out_of_range_are_no_times(spark):
    line = '{"id":1,"user":{"id":2},"timestamp_ms":"9223372036854775807"}'
    lines = spark.createDataFrame([("p", 1, line)], "path string, line_no long, value string")
    assert [r.created_at for r in lines_to_posts(lines).collect()] == [None]


def test_lines_are_parsed_once_however_many_fields_are_used(spark):
    for rows in (lines_to_posts(_lines(spark)), parse_status_lines(_lines(spark)), reject_status_lines(_lines(spark))):
        assert rows._jdf.queryExecution().executedPlan().toString().count("from_json") == 1
