"""Tests for the HTTP source and the extract job. The transport is mocked, so no test opens a connection."""

import io
import json
import time
import urllib.error
import urllib.request
import urllib.response
import uuid
from collections import Counter
from dataclasses import replace
from pathlib import Path
from urllib.parse import parse_qs, urlsplit

import pyarrow as pa
import pytest
from specyard.operators.responses import build_parameter_grid
from specyard.plans.extract import STEP, ExtractPlan, extract
from specyard.session import create_small_dataframe
from specyard.sources.rest import HttpService, HttpResponse, http_get
from tests.support import get_physical_plan, make_response_row, to_sorted_tuples

# Dummy key, used only in tests.
API_KEY = "made-up-key"


def makes(spark, *names):
    return create_small_dataframe(spark, [(name,) for name in names], "make string")


class FakeNetwork:
    """Fake API whose response depends on the make. Calls are logged to files because they run in other processes."""

    def __init__(self, state_dir: Path):
        self.folder = state_dir
        state_dir.mkdir()

    def calls(self) -> Counter:
        return Counter(
            tuple(json.loads(path.read_text())) for path in self.folder.glob("*.call")
        )

    def service(self, **overrides) -> HttpService:
        state_dir = self.folder
        expected_headers = {"X-Api-Key": API_KEY}

        def transport(url, headers, timeout_s):
            (make,), (year,) = parse_qs(urlsplit(url).query).values()
            (state_dir / f"{uuid.uuid4()}.call").write_text(
                json.dumps([make, int(year)])
            )
            is_first_call = not (state_dir / f"{make}{year}").exists()
            (state_dir / f"{make}{year}").touch()
            if year == "2020" and (state_dir / "stop").exists():
                raise RuntimeError("the job was stopped")
            if (make, year) == ("lost", "2020") and is_first_call:
                raise RuntimeError("the executor was lost")
            failures = {
                "silent": HttpResponse(),
                "unknown": HttpResponse(404, "[]"),
                "garbled": HttpResponse(200, '{"error": 1}'),
            }
            if make in failures or headers != expected_headers:
                return failures.get(make, HttpResponse(401, ""))
            if make == "busy" and is_first_call:
                return HttpResponse(429, "")
            return HttpResponse(200, json.dumps([{"make": make, "year": year}]))

        return HttpService(
            "https://specs.example/v1",
            API_KEY,
            transport=transport,
            **{"first_pause_s": 0, **overrides},
        )


@pytest.fixture
def network(tmp_path) -> FakeNetwork:
    return FakeNetwork(tmp_path / "network")


@pytest.fixture
def raw(tmp_path) -> str:
    return str(tmp_path / "raw")


def test_only_transient_failures_are_retried(spark, network):
    grid_df = build_parameter_grid(
        makes(spark, "A & Ñ=1", "busy", "silent", "unknown"), [2019]
    )
    assert to_sorted_tuples(
        network.service().fetch(grid_df), "make", "status", "attempts"
    ) == [
        ("A & Ñ=1", 200, 1),
        ("busy", 200, 2),
        ("silent", None, 3),
        ("unknown", 404, 1),
    ]


def test_api_key_is_not_exposed_in_repr_or_query_plan(spark, network):
    service = network.service()
    assert API_KEY not in repr(service) + get_physical_plan(
        service.fetch(build_parameter_grid(makes(spark, "a")))
    )


def test_rate_limit_is_enforced(spark, network):
    start_time = time.monotonic()
    network.service(connections=2, requests_per_second=4).fetch(
        build_parameter_grid(makes(spark, "a"))
    ).collect()
    assert time.monotonic() - start_time > 1.5


def test_exponential_backoff_respects_retry_after_up_to_max_delay(monkeypatch):
    delays = []
    responses = iter(
        [
            HttpResponse(),
            HttpResponse(503),
            HttpResponse(429, "", 7),
            HttpResponse(429, "", 9999),
            HttpResponse(200, "[]"),
        ]
    )
    monkeypatch.setattr(time, "sleep", delays.append)
    service = HttpService(
        "https://specs.example/v1",
        API_KEY,
        max_attempts=9,
        transport=lambda *_: next(responses),
    )
    (result_batch,) = service._fetch_share(None, [pa.record_batch({"make": ["a"]})])
    assert result_batch.to_pylist() == [
        {"make": "a", "status": 200, "body": "[]", "attempts": 5, "cut_short": False}
    ]
    assert delays == [0, 1, 2, 7, 60]


def test_redirect_is_not_followed_with_api_key(monkeypatch):
    requested_urls = []

    def redirect(handler, request):
        requested_urls.append(request.full_url)
        response = urllib.response.addinfourl(
            io.BytesIO(), {"location": "https://other.example"}, request.full_url, 302
        )
        response.msg = "Found"
        return response

    monkeypatch.setattr(urllib.request.HTTPSHandler, "https_open", redirect)
    assert http_get("https://specs.example/v1", {"X-Api-Key": API_KEY}, 1).status == 302
    assert requested_urls == ["https://specs.example/v1"]


def test_http_errors_and_timeouts_are_returned_as_responses(monkeypatch):
    def request_with_error(error):
        def raise_error(self, request, timeout):
            raise error

        monkeypatch.setattr(urllib.request.OpenerDirector, "open", raise_error)
        return http_get("https://specs.example/v1", {}, 1)

    rate_limit_error = urllib.error.HTTPError(
        "", 429, "", {"Retry-After": "7"}, io.BytesIO(b"slow down")
    )
    assert request_with_error(rate_limit_error) == HttpResponse(429, "slow down", 7.0)
    assert request_with_error(TimeoutError()) == HttpResponse()


def test_each_make_year_is_requested_once_and_failures_are_quarantined(
    spark, network, raw, quarantine
):
    plan = ExtractPlan(
        makes(spark, "a", "a", None, "unknown", "garbled"),
        network.service(),
        [2019, 2020],
    )
    result = extract(plan, raw, quarantine)
    assert (result.requests, result.failed_requests, result.staged_records) == (6, 4, 2)
    assert list(network.calls().values()) == [1] * 6
    assert to_sorted_tuples(
        quarantine.read(STEP).filter("year = 2020"), "make", "reason"
    ) == [
        ("garbled", "bad_body"),
        ("unknown", "http_error"),
    ]


def test_quota_applies_across_retries_and_passes(spark, network, raw, quarantine):
    plan = ExtractPlan(
        makes(spark, "a", "silent"),
        network.service(connections=2),
        years_per_pass=3,
        quota=9,
    )
    result = extract(plan, raw, quarantine)
    assert network.calls().total() == 9
    assert result.requests == 16 and quarantine.reasons(STEP)["over_quota"] >= 7


def test_requests_are_not_rejected_while_quota_remains(spark, network, raw, quarantine):
    plan = ExtractPlan(
        makes(spark, "silent", *map(str, range(39))),
        network.service(),
        [2019],
        quota=48,
    )
    result = extract(plan, raw, quarantine)
    assert (result.requests, result.staged_records, quarantine.reasons(STEP)) == (
        40,
        39,
        {"timeout": 1},
    )
    assert network.calls().total() <= 48
