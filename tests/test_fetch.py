"""Fetching with scripted transports: retries, waits, and one row per attempt."""

from aptdeals.sources.fetch import Reply, fetch_responses, fetch_unit


class Scripted:
    """Answers each attempt from a fixed script, made up for the test."""

    def __init__(self, script):
        self.script = script

    def get(self, request, attempt):
        return self.script[attempt - 1]


OK_BODY = "<response><header><resultCode>000</resultCode></header><body><items/></body></response>"


def test_retries_http_error_then_timeout_then_succeeds():
    waits = []
    script = [Reply(500, "err", "http", 5), Reply(None, None, "timeout", 15000), Reply(200, OK_BODY, None, 7)]
    rows = fetch_unit(Scripted(script), {"lawd_cd": "11110", "deal_ymd": "202601"}, sleep=waits.append)
    assert [r["attempt"] for r in rows] == [1, 2, 3]
    assert [r["http_status"] for r in rows] == [500, None, 200]
    assert waits == [1.0, 1.5]


def test_three_failures_give_up():
    waits = []
    script = [Reply(None, None, "connection", 0)] * 3
    rows = fetch_unit(Scripted(script), {"lawd_cd": "11110", "deal_ymd": "202601"}, sleep=waits.append)
    assert len(rows) == 3 and all(r["error_kind"] == "connection" for r in rows)
    assert waits == [1.5, 1.5]


def test_error_code_is_not_retried():
    body = "<response><header><resultCode>99</resultCode></header></response>"
    rows = fetch_unit(Scripted([Reply(200, body, None, 3)]), {"lawd_cd": "1", "deal_ymd": "202601"}, sleep=lambda s: None)
    assert len(rows) == 1


def test_fetch_job_writes_one_row_per_attempt(spark):
    requests = spark.createDataFrame(
        [(1, 1, "11110", "202511"), (1, 2, "11110", "202512"), (2, 1, "11140", "202601")],
        "run_id long, seq int, lawd_cd string, deal_ymd string",
    )

    def factory():
        class ByDistrict:
            def get(self, request, attempt):
                if request["lawd_cd"] == "11140" and attempt == 1:
                    return Reply(503, None, "http", 1)
                return Reply(200, "<response/>", None, 1)

        return ByDistrict()

    out = fetch_responses(requests, factory, partitions=2, sleep=lambda s: None).collect()
    got = sorted((r.run_id, r.lawd_cd, r.deal_ymd, r.attempt, r.http_status) for r in out)
    assert got == [
        (1, "11110", "202511", 1, 200),
        (1, "11110", "202512", 1, 200),
        (2, "11140", "202601", 1, 503),
        (2, "11140", "202601", 2, 200),
    ]
    assert len({r.response_id for r in out}) == 4
