"""Fetching and polling tests using stubs. URLs and responses are synthetic; no server is run."""

import io
import json
import tempfile
import threading
import time
import tracemalloc
import weakref
import zlib
from datetime import timedelta
from functools import partial
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

import pyarrow as pa
import pytest

from tallytide import schemas
from tallytide.sources import web_api
from tallytide.sources.dataset import stream_folder
from tallytide.sources.json_documents import read_json_facts
from tallytide.sources.tables import ParquetFolder
from tallytide.sources.web_api import WebClient, read_api
from tallytide.streaming.polling import Poller
from tallytide.streaming.rollups import ResponseRollups
from tests.crashing import Crash, crash_at_commit
from tests.rows import INT64_MAX, collect_multiset, make_df, collect_tuples

URL = "https://facts.invalid/counts"
FACTS = [
    (9, "a", 1),
    (10, "a", 2),
    (10, "a", 2),
    (19, None, INT64_MAX),
    (20, '📦"\\\n', None),
    (35, "", 5),
]


def make_json_body(facts, **json_kwargs):
    return json.dumps(
        [dict(zip(("ts", "group_name", "cnt"), fact)) for fact in facts], **json_kwargs
    )


def serve(url, timeout, overshoot=0):
    params = {name: int(bound) for name, bound in parse_qsl(urlsplit(url).query)}
    start = params.get("from_ge", -INT64_MAX) - overshoot
    end = params.get("to_lt", INT64_MAX) + overshoot
    facts = [fact for fact in FACTS if start <= fact[0] < end]
    return 200, [
        bytes([byte]) for byte in make_json_body(facts, ensure_ascii=False).encode()
    ]


def time_out(url, timeout):
    raise TimeoutError


@pytest.mark.parametrize(
    ("length", "max_bytes"), [(1, 9), (7, None), (25, 9), (1000, None)]
)
def test_read_api_returns_exact_range_for_any_slice_length_and_size_limit(
    spark, length, max_bytes
):
    client = WebClient(serve, max_answer_bytes=max_bytes)
    starts = [10 + (fact[0] - 10) // length * length for fact in FACTS[1:5]]
    assert collect_multiset(
        read_api(spark, URL, 10, 35, length, client)
    ) == collect_multiset(
        (start, min(start + length, 35), *fact)
        for start, fact in zip(starts, FACTS[1:5])
    )


@pytest.mark.parametrize(("length", "max_bytes"), [(1, None), (10, None), (1000, 9)])
def test_out_of_range_records_do_not_create_duplicates(spark, length, max_bytes):
    client = WebClient(partial(serve, overshoot=1), max_answer_bytes=max_bytes)
    facts_df = read_api(spark, URL, 10, 35, length, client)
    assert collect_multiset(facts_df.drop("from_ge", "to_lt")) == collect_multiset(
        FACTS[1:5]
    )


@pytest.mark.parametrize(
    ("period", "facts", "max_bytes"),
    [
        ((None, 20), FACTS[:4], 90),
        ((20, None), FACTS[4:], None),
        ((None, None), FACTS, 200),
    ],
)
def test_missing_bound_is_treated_as_unbounded(spark, period, facts, max_bytes):
    result_df = read_api(
        spark, URL, *period, client=WebClient(serve, max_answer_bytes=max_bytes)
    )
    assert collect_multiset(result_df) == collect_multiset(
        (*period, *fact) for fact in facts
    )


def test_reversed_range_sends_no_requests(spark):
    assert read_api(spark, URL, 35, 10, client=WebClient(time_out)).isEmpty()


def test_non_array_json_returns_no_facts(spark):
    assert read_api(
        spark, URL, 0, 9, client=WebClient(lambda *_: (200, [b'{"ts": 1}']))
    ).isEmpty()


@pytest.mark.parametrize(
    ("fetch", "message"),
    [
        (time_out, "timeout"),
        (lambda *_: (302, [b"[]"]), "status 302"),
        (lambda *_: (200, [b'[{"ts": 1']), "invalid JSON"),
        (lambda *_: (204, []), "invalid JSON"),
    ],
)
def test_read_api_raises_on_timeout_or_invalid_response(spark, fetch, message):
    with pytest.raises(Exception, match=rf"slice \[0, 9\): {message}"):
        read_api(spark, URL, 0, 9, client=WebClient(fetch))


def test_transient_failures_are_retried_with_configured_timeout(spark):
    statuses = [503, 429, 200]

    def flaky_fetch(url, timeout):
        return statuses.pop(0), [
            make_json_body([(1, "timeout in ms", int(timeout * 1000))]).encode()
        ]

    client = WebClient(flaky_fetch, timeout_ms=250, attempts=3, retry_pause_ms=1)
    assert collect_tuples(read_api(spark, URL, 0, 9, client=client)) == [
        (0, 9, 1, "timeout in ms", 250)
    ]


def fetch_body(chunks):
    request = pa.record_batch({"url": [URL], "from_ge": [0], "to_lt": [9]})
    return WebClient(lambda *_: (200, chunks))._answered(request)["body"][0]


def test_multibyte_body_is_not_duplicated_in_memory():
    chunks = ["📦".encode(), *[b"x" * 2**20] * 4]
    fetch_body([b"[]"])
    tracemalloc.start()
    try:
        body = fetch_body(chunks)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert body.as_py().encode() == b"".join(chunks)
    assert peak < 1.5 * sum(map(len, chunks))


# Synthetic bodies with byte order marks and deliberately invalid UTF-8.
@pytest.mark.parametrize(
    "raw",
    [
        b"",
        b"\xef\xbb",
        "\ufeff\ufeff📦".encode(),
        b"a\xff\xed\xa0\x80\xd0b\xf0\x9f\x93",
    ],
)
def test_body_decoding_is_independent_of_chunk_boundaries(raw):
    for chunks in ([raw], [bytes([byte]) for byte in raw]):
        assert fetch_body(chunks).as_py() == raw.decode("utf-8-sig", errors="replace")


def fetch_partition_responses(fetch, num_requests, num_threads):
    starts = list(range(num_requests))
    requests = {
        "url": [URL] * num_requests,
        "from_ge": starts,
        "to_lt": [n + 1 for n in starts],
    }
    return WebClient(fetch)._ask_each(iter([pa.record_batch(requests)]), num_threads)


def test_concurrent_responses_use_bounded_memory():
    # Synthetic 8 MiB bodies with a byte order mark and a deliberately truncated last character.
    padding = [b"x" * 2**16] * 128
    barrier = threading.Barrier(16)

    def make_chunks(url):
        return [f"\ufeff{url}📦".encode(), *padding, b"\xf0\x9f"]

    def stream_then_wait(url):
        yield from make_chunks(url)
        barrier.wait(60)

    responses = fetch_partition_responses(
        lambda url, _: (200, stream_then_wait(url)), 32, 16
    )
    tracemalloc.start()
    try:
        actual_checksums = {
            r["from_ge"][0].as_py(): zlib.crc32(r["body"][0].as_buffer())
            for r in responses
        }
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    raw_bodies = (
        b"".join(make_chunks(web_api.build_slice_url(URL, n, n + 1))) for n in range(32)
    )
    expected_checksums = [
        zlib.crc32(raw.decode("utf-8-sig", errors="replace").encode())
        for raw in raw_bodies
    ]
    assert actual_checksums == dict(enumerate(expected_checksums))
    assert peak < sum(map(len, padding))


def test_response_is_released_after_being_yielded():
    responses = fetch_partition_responses(serve, 15, 16)
    response_refs = [weakref.ref(next(responses)) for _ in range(14)]
    time.sleep(0.2)
    assert all(ref() is None for ref in response_refs)
    assert len(list(responses)) == 1


def test_local_disk_error_is_not_treated_as_source_failure(monkeypatch, tmp_path):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path / "missing"))
    assert fetch_body([b"[]"]).as_py() == "[]"
    with pytest.raises(FileNotFoundError):
        fetch_body([b" " * 2**20, b"[]"])


def test_interrupted_body_is_treated_as_no_response():
    def stream_then_reset():
        yield b" " * 2**20
        raise ConnectionResetError

    (response,) = fetch_partition_responses(lambda *_: (200, stream_then_reset()), 1, 1)
    assert response.select(["http_status", "body"]).to_pylist() == [
        dict(http_status=None, body=None)
    ]


def test_slice_bounds_override_existing_query_params():
    slice_url = web_api.build_slice_url(f"{URL}?shard=a%26b&from_ge=1&to_lt=2", 10, 20)
    assert slice_url == f"{URL}?shard=a%26b&from_ge=10&to_lt=20"


def test_http_get_returns_error_responses(monkeypatch):
    def raise_http_error(request, timeout):
        raise HTTPError(
            request.full_url, 502, "", {}, io.BytesIO(f"ждите {timeout}".encode())
        )

    monkeypatch.setattr(web_api, "urlopen", raise_http_error)
    status, chunks = web_api.http_get(URL, 1.0)
    assert (status, b"".join(chunks).decode()) == (502, "ждите 1.0")


def test_http_get_rejects_file_urls():
    with pytest.raises(OSError, match="not a web address"):
        web_api.http_get(f"file://{__file__}", 1.0)


def test_json_documents_round_trip(spark, tmp_path):
    (tmp_path / "a.json").write_text(make_json_body(FACTS[:3], indent=2))
    (tmp_path / "b.json").write_text(
        make_json_body(FACTS[3:], ensure_ascii=False), encoding="utf-8"
    )
    (tmp_path / "c.json").write_text("[\n{},\n{}]")
    (tmp_path / "d.json").write_text("[]")
    assert collect_multiset(read_json_facts(spark, tmp_path)) == collect_multiset(
        FACTS + [(None, None, None)] * 2
    )


def test_truncated_json_document_fails_the_read(spark, tmp_path):
    (tmp_path / "a.json").write_text(make_json_body(FACTS)[:-9])
    with pytest.raises(Exception, match="a.json"):
        read_json_facts(spark, tmp_path).collect()


@pytest.fixture
def landing(spark, tmp_path):
    return ParquetFolder(spark, tmp_path / "landing", schemas.API_RESPONSES)


def test_poller_resumes_retries_and_respects_time_bounds(spark, landing, tmp_path):
    sources = [
        (1, "open", URL, 0, None),
        (2, "ends", URL, 5, 18),
        (3, "no start", URL, None, None),
        (4, "reversed", URL, 9, 3),
        (5, "no address", None, 0, None),
    ]
    sources = make_df(spark, sources, schemas.API_SOURCES)
    Poller(sources, landing, tmp_path, WebClient(time_out), 10, lambda: 100).poll()
    resumed_poller = Poller(
        sources, landing, tmp_path, WebClient(serve), 10, lambda: 104
    )
    resumed_poller.poll()
    resumed_poller.poll()

    responses_df = landing.read().orderBy("source_id", "response_id")
    assert responses_df.select("response_id").distinct().count() == 9
    assert collect_tuples(
        responses_df.select("source_id", "from_ge", "to_lt", "http_status")
    ) == [
        *[(1, 0, 10, None), (1, 0, 10, 200), (1, 10, 20, 200)],
        *[(2, 5, 15, None), (2, 5, 15, 200), (2, 15, 18, 200)],
        *[(3, 90, 100, None), (3, 90, 100, 200), (3, 100, 104, 200)],
    ]


def test_poller_resumes_from_cursors_and_recovers_from_crash(spark, landing, tmp_path):
    def make_poller(table, url=URL):
        sources = make_df(spark, [(1, "one", url, 0, None)], schemas.API_SOURCES)
        return Poller(sources, table, tmp_path, WebClient(serve), 10)

    first_poller = make_poller(landing)
    first_poller.poll()
    with pytest.raises(Crash), crash_at_commit(1):
        first_poller.poll()
    make_poller(landing).poll()
    assert collect_multiset(landing.read().select("from_ge")) == collect_multiset(
        [(0,), (10,), (20,)]
    )

    other_landing = ParquetFolder(spark, tmp_path / "elsewhere", schemas.API_RESPONSES)
    make_poller(other_landing, url=None).poll()
    make_poller(other_landing).poll()
    assert collect_tuples(other_landing.read().select("from_ge")) == [(30,)]


def test_poller_shrinks_slice_after_oversized_response(spark, landing, tmp_path):
    sources = make_df(spark, [(1, "one", URL, 8, None)], schemas.API_SOURCES)
    poller = Poller(
        sources, landing, tmp_path, WebClient(serve, max_answer_bytes=100), 32
    )
    for _ in range(3):
        poller.poll()
    assert collect_multiset(
        landing.read().selectExpr("from_ge", "to_lt", "body IS NULL")
    ) == collect_multiset([(8, 40, True), (8, 10, False), (10, 14, False)])


def test_sixty_unresponsive_sources_time_out_within_one_interval(
    spark, landing, tmp_path
):
    def hang(url, timeout):
        time.sleep(timeout)
        raise TimeoutError

    sources = make_df(
        spark,
        [(n, "dead", f"{URL}/{n}", 0, None) for n in range(60)],
        schemas.API_SOURCES,
    )
    Poller(sources, landing, tmp_path, WebClient(hang)).poll()
    fetch_times, latencies_ms = zip(
        *collect_tuples(landing.read().select("fetched_at", "elapsed_ms"))
    )
    assert len(fetch_times) == 60 and min(latencies_ms) >= 1000
    assert max(fetch_times) - min(fetch_times) < timedelta(seconds=6)


def test_running_poller_feeds_rollup_stream(spark, landing, tmp_path):
    sources = make_df(spark, [(1, "one", URL, 0, 19)], schemas.API_SOURCES)
    Poller(sources, landing, tmp_path, WebClient(serve), 10).run(
        3, timedelta(milliseconds=100)
    )

    stream_df = stream_folder(spark, landing.path, schemas.API_RESPONSES)
    rollups_df = ResponseRollups(spark, tmp_path / "job").catch_up(stream_df)
    assert collect_multiset(rollups_df.select("group_name", "cnt")) == collect_multiset(
        [("a", 1), ("a", 4)]
    )
