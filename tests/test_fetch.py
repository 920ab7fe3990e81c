"""Download tests that run without a server. All URLs and API keys are fake."""

import io
import time
import urllib.error
from email import message_from_string
from unittest import mock

import pytest

from quayline.sources.fetch import FetchPolicy, _fetch, fetch_documents, fetch_text
from tests.support import to_multiset, make_df

URL = "https://service.example/data?key=made-up-key"
SHORT_TIMEOUT_POLICY = FetchPolicy(
    timeout_seconds=0.2, retries=2, retry_delay_seconds=0
)


class FakeResponse(io.BytesIO):
    def __init__(self, content: bytes = b"", content_type: str = "text/csv"):
        super().__init__(content)
        self.headers = message_from_string(f"Content-Type: {content_type}")


class EndlessResponse(FakeResponse):
    def read1(self, size: int) -> bytes:
        time.sleep(0.01)
        return b"drip"


def status(code: int) -> urllib.error.HTTPError:
    return urllib.error.HTTPError(URL, code, URL, None, io.BytesIO())


def test_returns_exact_body_or_error_per_url(spark, tmp_path):
    contents = {
        "text": "\ufeffa\r\né".encode(),
        "empty": b"",
        "binary": b"\xff",
        "plain.gz": b"x",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    url_rows = [(name, (tmp_path / name).as_uri()) for name in (*contents, "missing")]
    requests_df = make_df(
        spark,
        [*url_rows, ("none", None), ("odd", "made-up-key")],
        "name STRING, url STRING",
    )
    assert to_multiset(fetch_text(requests_df, FetchPolicy(tasks=2))) == to_multiset(
        [
            ("text", "\ufeffa\r\né", None),
            ("empty", "", None),
            ("plain.gz", "x", None),
            ("binary", None, "UnicodeDecodeError"),
            ("missing", None, "FileNotFoundError"),
            ("none", None, "no address"),
            ("odd", None, "ArrowInvalid"),
        ]
    )


@pytest.mark.parametrize(
    ("replies", "expected"),
    [
        ([status(503), status(429), FakeResponse(b"at last")], ("at last", None)),
        ([status(404)], (None, "HTTP 404")),
        ([urllib.error.URLError(URL)] * 3, (None, "URLError")),
    ],
)
def test_retries_only_transient_failures_and_omits_url_from_errors(replies, expected):
    with mock.patch("urllib.request.urlopen", side_effect=replies) as urlopen:
        assert _fetch(URL, SHORT_TIMEOUT_POLICY)[:2] == expected
    assert urlopen.call_count == len(replies)


def test_stalled_download_times_out():
    start_time = time.monotonic()
    with mock.patch(
        "urllib.request.urlopen", side_effect=lambda *args, **kwargs: time.sleep(30)
    ):
        assert _fetch(URL, SHORT_TIMEOUT_POLICY)[:2] == (None, "Stalled")
    assert time.monotonic() - start_time < 10


def test_slow_response_is_closed_before_retry():
    responses = []

    def fake_urlopen(*args, **kwargs):
        assert all(response.closed for response in responses)
        responses.append(EndlessResponse())
        return responses[-1]

    with mock.patch("urllib.request.urlopen", fake_urlopen):
        assert (
            _fetch(URL, FetchPolicy(timeout_seconds=1, retry_delay_seconds=0)).error
            == "TimeoutError"
        )
    assert [response.closed for response in responses] == [True, True]


def test_response_charset_overrides_request_charset():
    with mock.patch(
        "urllib.request.urlopen",
        return_value=FakeResponse(b"\xe9", 'text/csv; charset="ISO-8859-1"'),
    ):
        assert _fetch(URL, SHORT_TIMEOUT_POLICY, "UTF-8") == (
            "é",
            None,
            "ISO-8859-1",
            1,
        )


def test_declared_charsets_preserve_bom_and_replace_each_invalid_byte(spark, tmp_path):
    contents = {
        "UTF-16LE": b"\xff\xfea\0",
        "UTF-8": b"\xe2\x82a",
        "US-ASCII": "é".encode(),
        "unheard-of": b"a",
    }
    for charset, content in contents.items():
        (tmp_path / charset).write_bytes(content)
    requests_df = make_df(
        spark,
        [((tmp_path / name).as_uri(), name) for name in contents],
        "url STRING, charset STRING",
    )
    assert to_multiset(
        fetch_documents(requests_df, FetchPolicy(tasks=1))
    ) == to_multiset(
        [
            ("\ufeffa", None, "UTF-16LE", 4),
            ("\ufffd\ufffda", None, "UTF-8", 3),
            ("\ufffd\ufffd", None, "US-ASCII", 2),
            (None, "LookupError", None, None),
        ]
    )
