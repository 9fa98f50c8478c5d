"""Executor-side HTTP fetching with a retry policy and a pluggable transport.

Requests are rows of a DataFrame; ``fetch_partitions`` runs the policy inside
``mapInPandas``, so the partition count caps concurrency (``repartition(n)``
for n requests in flight).  The transport is an argument: ``UrllibTransport``
calls the network, ``ReplayTransport`` answers from landed responses, so jobs
and tests run offline.  Only idempotent GETs are issued, because a retried task
repeats its requests.  Request headers (credentials) never reach output rows.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.request
from dataclasses import dataclass
from email.utils import parsedate_to_datetime

RETRY_STATUSES = {429, 500, 502, 503, 504}


@dataclass
class Response:
    status: int
    body: str
    retry_after: float | None = None


class UrllibTransport:
    """GET over the network with certificate verification left on."""

    def __init__(self, timeout: float = 30.0):
        self.timeout = timeout

    def get(self, url: str, headers: dict | None = None) -> Response:
        req = urllib.request.Request(url, headers=headers or {}, method="GET")
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as r:
                return Response(r.status, r.read().decode("utf-8", "replace"))
        except urllib.error.HTTPError as e:
            return Response(e.code, e.read().decode("utf-8", "replace"),
                            retry_after(e.headers.get("Retry-After") if e.headers else None))


def retry_after(header: str | None) -> float | None:
    """Seconds that a Retry-After header asks to wait: a number, or the time left until a date."""
    if not header:
        return None
    try:
        return max(0.0, float(header))
    except ValueError:
        pass
    try:
        when = parsedate_to_datetime(header)
    except ValueError:
        return None
    return max(0.0, (when - dt.datetime.now(when.tzinfo)).total_seconds())


class ReplayTransport:
    """Answers each URL with its recorded responses in order, repeating the last."""

    def __init__(self, responses: dict[str, list[Response]]):
        self.responses = responses
        self.calls: dict[str, int] = {}

    def get(self, url: str, headers: dict | None = None) -> Response:
        answers = self.responses.get(url)
        if not answers:
            raise ConnectionError(f"no recorded response for {url}")
        i = self.calls.get(url, 0)
        self.calls[url] = i + 1
        return answers[min(i, len(answers) - 1)]


@dataclass
class FetchResult:
    status: int | None
    body: str | None
    attempts: int
    outcome: str  # ok, client_error, exhausted, connection_error


def fetch_with_retry(transport, url: str, headers: dict | None = None, max_retries: int = 3,
                     backoff: float = 2.0, sleep=time.sleep) -> FetchResult:
    """GET with at most ``max_retries`` retries.

    429: wait Retry-After (or the backoff) and retry; 5xx or a connection error:
    wait backoff ** attempt and retry; other 4xx: fail at once.
    """
    attempt = 0
    while True:
        attempt += 1
        try:
            r = transport.get(url, headers)
        except (ConnectionError, OSError):
            if attempt > max_retries:
                return FetchResult(None, None, attempt, "connection_error")
            sleep(backoff ** attempt)
            continue
        if r.status == 200:
            return FetchResult(200, r.body, attempt, "ok")
        if r.status in RETRY_STATUSES:
            if attempt > max_retries:
                return FetchResult(r.status, r.body, attempt, "exhausted")
            wait = r.retry_after if (r.status == 429 and r.retry_after is not None) else backoff ** attempt
            sleep(wait)
            continue
        return FetchResult(r.status, r.body, attempt, "client_error")


# -- executor-side jobs over request rows -------------------------------------------------

CURSOR_SCHEMA = "seed_url string, page_index int, record_index int, record string"
KEYED_SCHEMA = "key bigint, record_index int, record string, status int, outcome string"
URL_TEXT_SCHEMA = "url string, status int, outcome string, body string"


def no_wait(_seconds):
    """Passed as ``sleep`` when answers are replayed."""


def follow_cursors(seeds, make_transport, next_key: str = "next", results_key: str = "results",
                   max_retries: int = 3, concurrency: int = 8, sleep=time.sleep):
    """Walk cursor-paginated feeds from seed rows (column ``seed_url``), following each
    response's ``next_key`` until none is left; unwrap ``results_key`` into records.

    A chain is serial by nature, so one chain runs in one task; chains run in
    parallel across ``concurrency`` partitions.  ``make_transport(row)`` gives the
    transport for a seed row (network, or a replay of recorded answers).
    """
    import json

    import pandas as pd

    def run(batches):
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                transport = make_transport(row)
                url, page, seen = row["seed_url"], 0, set()
                while url and url not in seen:
                    seen.add(url)
                    res = fetch_with_retry(transport, url, max_retries=max_retries, sleep=sleep)
                    if res.outcome != "ok":
                        break
                    try:
                        doc = json.loads(res.body)
                    except ValueError:
                        break
                    for j, rec in enumerate(doc.get(results_key) or []):
                        out.append((row["seed_url"], page, j, json.dumps(rec, ensure_ascii=False)))
                    url = doc.get(next_key)
                    page += 1
            yield pd.DataFrame(out, columns=["seed_url", "page_index", "record_index", "record"])

    return seeds.repartition(concurrency).mapInPandas(run, CURSOR_SCHEMA)


def fetch_by_key(keys, url_template: str, make_transport, concurrency: int = 5, max_retries: int = 3,
                 sleep=time.sleep):
    """One GET per key row (column ``key``) of ``url_template.format(key=...)``, at most
    ``concurrency`` in flight.  A JSON-array answer yields one row per element; a key
    whose request fails yields a single row with NULL record and its outcome."""
    import json

    import pandas as pd

    def run(batches):
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                transport = make_transport(row)
                res = fetch_with_retry(transport, url_template.format(key=row["key"]), max_retries=max_retries,
                                       sleep=sleep)
                recs = None
                if res.outcome == "ok":
                    try:
                        recs = json.loads(res.body)
                    except ValueError:
                        recs = None
                if isinstance(recs, list):
                    for j, rec in enumerate(recs):
                        out.append((row["key"], j, json.dumps(rec, ensure_ascii=False), res.status, res.outcome))
                else:
                    out.append((row["key"], None, None, res.status, res.outcome if res.outcome != "ok" else "bad_body"))
            yield pd.DataFrame(out, columns=["key", "record_index", "record", "status", "outcome"])

    return keys.repartition(concurrency).mapInPandas(run, KEYED_SCHEMA)


def fetch_texts(urls, make_transport, concurrency: int = 8, max_retries: int = 3, sleep=time.sleep):
    """GET each row's ``url`` and return its status, outcome and body text."""
    import pandas as pd

    def run(batches):
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                res = fetch_with_retry(make_transport(row), row["url"], max_retries=max_retries, sleep=sleep)
                out.append((row["url"], res.status, res.outcome, res.body if res.outcome == "ok" else None))
            yield pd.DataFrame(out, columns=["url", "status", "outcome", "body"])

    return urls.repartition(concurrency).mapInPandas(run, URL_TEXT_SCHEMA)


class RowReplay:
    """Transport factory for rows carrying their recorded answers in columns
    ``urls``, ``statuses`` and ``bodies`` (arrays of equal length)."""

    def __call__(self, row) -> ReplayTransport:
        answers: dict[str, list[Response]] = {}
        def items(name):
            v = row.get(name)
            return [] if v is None else list(v)

        for u, s, b in zip(items("urls"), items("statuses"), items("bodies")):
            answers.setdefault(u, []).append(Response(int(s), b))
        return ReplayTransport(answers)
