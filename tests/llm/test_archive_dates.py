"""Archive records carry their time in UTC, whatever the time zone of the session."""

import re
from datetime import datetime, timedelta, timezone

from aptdeals.llm import warc


def test_dates_are_in_utc(spark):
    pages = spark.createDataFrame([(1, "http://a/", "<p>text</p>")], "page_id long, url string, html string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("Asia/Seoul", "America/New_York", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", other)
            record = warc.archive_records(pages).first().record
            written = datetime.strptime(re.search(r"WARC-Date: (\S+)Z", record)[1], "%Y-%m-%dT%H:%M:%S").replace(tzinfo=timezone.utc)
            assert abs(datetime.now(timezone.utc) - written) < timedelta(minutes=5)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
