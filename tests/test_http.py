"""The retry policy of executor-side fetching, against recorded answers."""

from shoreline.sources.http import ReplayTransport, Response, fetch_with_retry


class Recorder:
    def __init__(self):
        self.waits = []

    def __call__(self, s):
        self.waits.append(s)


def test_throttled_then_ok_waits_retry_after():
    t = ReplayTransport({"u": [Response(429, "", retry_after=7), Response(200, "[]")]})
    sleep = Recorder()
    r = fetch_with_retry(t, "u", sleep=sleep)
    assert (r.status, r.attempts, r.outcome, sleep.waits) == (200, 2, "ok", [7])


def test_server_errors_back_off_exponentially_and_give_up():
    t = ReplayTransport({"u": [Response(503, "busy")]})
    sleep = Recorder()
    r = fetch_with_retry(t, "u", max_retries=3, backoff=2, sleep=sleep)
    assert (r.outcome, r.attempts, sleep.waits) == ("exhausted", 4, [2, 4, 8])


def test_client_error_fails_at_once():
    t = ReplayTransport({"u": [Response(404, ""), Response(200, "[]")]})
    r = fetch_with_retry(t, "u", sleep=Recorder())
    assert (r.outcome, r.attempts) == ("client_error", 1)


def test_connection_error_retries():
    r = fetch_with_retry(ReplayTransport({}), "missing", max_retries=2, sleep=Recorder())
    assert (r.outcome, r.attempts) == ("connection_error", 3)
