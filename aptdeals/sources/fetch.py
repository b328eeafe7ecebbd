"""Fetching XML responses of the sale report service as a Spark job.

The request table (one row per district, month and page of a run) is spread
over a fixed number of partitions, which bounds how many requests are in
flight; each task fetches its rows one by one with retries and a pause, and
writes one response row per attempt. The transport is injected: production
passes an HTTP transport, tests a scripted one. Responses should be written
to a table right away (`land_responses`), because every action or task retry
on a lazy plan would fetch again.
"""

from __future__ import annotations

import http.client
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aptdeals import schemas

# Request parameters of the service: page size and the first page.
PAGE_SIZE = 1000

MAX_ATTEMPTS = 3
PAUSE_SEC = 0.2        # after every request unit
HTTP_RETRY_SEC = 1.0   # after a status other than 200
ERROR_RETRY_SEC = 1.5  # after a timeout or a connection error
TIMEOUT_SEC = 15.0


@dataclass
class Reply:
    http_status: int | None
    body: str | None
    error_kind: str | None
    elapsed_ms: int


class HttpTransport:
    """GET requests against the service. The service key travels in the
    query string, so neither URLs nor exception text are ever returned."""

    def __init__(self, base_url: str, service_key: str, timeout: float = TIMEOUT_SEC):
        self.base_url = base_url
        self.service_key = service_key
        self.timeout = timeout

    def get(self, request: dict, attempt: int) -> Reply:
        params = {
            "serviceKey": self.service_key,
            "LAWD_CD": request["lawd_cd"],
            "DEAL_YMD": request["deal_ymd"],
            "numOfRows": str(PAGE_SIZE),
            "pageNo": str(request.get("page") or 1),
        }
        url = f"{self.base_url}?{urllib.parse.urlencode(params)}"
        start = time.monotonic()
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                body = resp.read().decode("utf-8", errors="replace")
                return Reply(resp.status, body, None if resp.status == 200 else "http", _ms(start))
        except urllib.error.HTTPError as e:
            return Reply(e.code, None, "http", _ms(start))
        except TimeoutError:
            return Reply(None, None, "timeout", _ms(start))
        except (urllib.error.URLError, http.client.HTTPException, OSError):
            return Reply(None, None, "connection", _ms(start))


def _ms(start: float) -> int:
    return int((time.monotonic() - start) * 1000)


def fetch_unit(
    transport,
    request: dict,
    sleep: Callable[[float], None] = time.sleep,
    clock: Callable[[], datetime] | None = None,
    max_attempts: int = MAX_ATTEMPTS,
    http_retry_sec: float = HTTP_RETRY_SEC,
    error_retry_sec: float = ERROR_RETRY_SEC,
) -> list[dict]:
    """All attempts of one request unit. A status other than 200 is retried
    after `http_retry_sec`, a timeout or connection error after
    `error_retry_sec`; a 200 ends the unit whatever its body says (result
    codes and malformed XML are judged when parsing)."""
    clock = clock or (lambda: datetime.now(timezone.utc).replace(tzinfo=None))
    out = []
    for attempt in range(1, max_attempts + 1):
        reply = transport.get(request, attempt)
        out.append(
            {
                "attempt": attempt,
                "http_status": reply.http_status,
                "error_kind": reply.error_kind,
                "fetched_at": clock(),
                "elapsed_ms": reply.elapsed_ms,
                "body": reply.body,
            }
        )
        if reply.http_status == 200:
            break
        if attempt < max_attempts:
            sleep(http_retry_sec if reply.http_status is not None else error_retry_sec)
    return out


def response_id(run_id: int, seq: int, attempt: int) -> int:
    """The id of one attempt of a run's request number `seq`."""
    if not 0 <= seq < 10**8 or not 0 <= run_id < 9 * 10**9:
        raise ValueError(f"run {run_id} or request {seq} is too large for a response id")
    return run_id * 10**9 + seq * 10 + attempt


def fetch_responses(
    requests: DataFrame,
    transport_factory: Callable[[], object],
    partitions: int = 4,
    pause_sec: float = PAUSE_SEC,
    max_attempts: int = MAX_ATTEMPTS,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """One response row per attempt for every request row (run_id, seq,
    lawd_cd, deal_ymd and optionally page). `partitions` tasks fetch in
    parallel; each pauses `pause_sec * partitions` after a unit, which keeps
    the overall rate at one unit per `pause_sec`. response_id is
    run_id * 10^9 + seq * 10 + attempt, so a rerun yields the same ids; a
    run_id or seq that leaves no room for this raises an error."""
    if max_attempts >= 10:
        raise ValueError("at most 9 attempts fit in a response id")
    cols = requests.columns
    reqs = requests if "page" in cols else requests.withColumn("page", F.lit(1))
    per_task_pause = pause_sec * partitions
    out_columns = [f.name for f in schemas.API_RESPONSES.fields]

    def fetch_partition(batches):
        transport = transport_factory()
        for pdf in batches:
            for req in pdf.to_dict("records"):
                rows = []
                for a in fetch_unit(transport, req, sleep=sleep, max_attempts=max_attempts):
                    rows.append(
                        {
                            "response_id": response_id(int(req["run_id"]), int(req["seq"]), a["attempt"]),
                            "run_id": req["run_id"],
                            "lawd_cd": req["lawd_cd"],
                            "deal_ymd": req["deal_ymd"],
                            "page": req["page"],
                            **a,
                        }
                    )
                sleep(per_task_pause)
                frame = pd.DataFrame(rows, columns=out_columns)
                frame["fetched_at"] = pd.to_datetime(frame["fetched_at"])
                yield frame.astype({"http_status": "Int64", "elapsed_ms": "Int64", "attempt": "int32", "page": "int32"})

    spread = reqs.repartition(partitions, "run_id", "seq")
    return spread.mapInPandas(fetch_partition, schemas.API_RESPONSES)


def land_responses(responses: DataFrame, path: str) -> DataFrame:
    """Writes fetched responses once, partitioned by run, and reads them back;
    later steps read the table, not the fetching plan."""
    # Grouping rows by run before the write keeps one or few files per run;
    # the shuffle also keeps fetched rows in shuffle files, so a failure
    # while writing does not fetch again.
    responses.hint("rebalance", "run_id").write.mode("errorifexists").partitionBy("run_id").parquet(path)
    return responses.sparkSession.read.schema(schemas.API_RESPONSES).parquet(path).select(
        *[f.name for f in schemas.API_RESPONSES.fields]
    )


# Ship this module's functions and classes by value with the tasks that run
# them, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
