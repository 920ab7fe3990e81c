"""Tests for name list loads. Input files (valid and malformed) are synthetic."""

import pytest

from quayline.plans.names import loads
from tests.support import at, to_multiset, crash_before_publishing, make_df

STORED = [(1, "Old", "F"), (2, "Old", "M"), (3, "Old", None)]


@pytest.fixture(params=[None, 4], ids=["whole", "bucketed"])
def target(request, spark, dataset, tmp_path):
    table = loads.name_table(spark, f"{tmp_path}/target", request.param)
    table.replace(dataset("name_gender", STORED))
    return table


def test_refresh_loads_latest_valid_file_and_rejects_invalid_files(
    dataset, target, new_table
):
    latest_valid_body = 'h\r\nO\'Neil,M\r\n\r\n"Bo", \r\n,'
    files = [
        (1, "h\nStale,F\n"),
        (1, latest_valid_body),
        (1, "h\na,b,c"),
        (2, "h\n"),
        (3, "h"),
    ]
    rows = [
        (file_id, feed_id, "", at("2021-12-01"), 200, body)
        for file_id, (feed_id, body) in enumerate(files)
    ]
    downloads = dataset("name_files", rows)
    rejects = new_table("rejects")
    with crash_before_publishing("target"):
        loads.refresh_feeds(downloads, target, rejects)
    assert to_multiset(target.read()) == to_multiset(STORED)
    for _ in range(2):
        refreshed = loads.refresh_feeds(downloads, target, rejects)
        assert to_multiset(refreshed) == to_multiset(
            [(1, "O'Neil", "M"), (1, '"Bo"', " "), (1, "", ""), STORED[2]]
        )
    assert to_multiset(
        rejects.read().select("file_id", "first_bad_line")
    ) == to_multiset([(2, 2), (4, None)])


def test_refresh_preserves_feed_rows_on_failed_download_or_invalid_file(
    spark, target, new_table, tmp_path
):
    (tmp_path / "1.csv").write_text("name,gender\nAda,F\nAda,F\n")
    (tmp_path / "2.csv").write_text("name,gender\nAda,far too wide\n")
    feed_urls = [
        (feed_id, (tmp_path / f"{feed_id}.csv").as_uri()) for feed_id in (1, 2, 3)
    ]
    feeds = make_df(spark, feed_urls, "feed_id BIGINT, url STRING")
    rejects = new_table("rejects")
    refreshed = loads.download_and_refresh(
        feeds, new_table("downloads"), target, rejects
    )
    assert to_multiset(refreshed) == to_multiset(
        [(1, "Ada", "F"), (1, "Ada", "F"), *STORED[1:]]
    )
    assert to_multiset(
        rejects.read().select("feed_id", "error", "long_genders")
    ) == to_multiset([(2, None, 1), (3, "FileNotFoundError", 0)])


def test_ingest_quarantines_malformed_lines_with_line_numbers(spark, new_table):
    files = make_df(
        spark, [(7, "\nAda,F\n \n\na,b,c\nBo,M\r")], "file_id BIGINT, body STRING"
    )
    loaded = loads.ingest_lines(files, new_table("lines"), new_table("quarantine"))
    assert to_multiset(loaded) == to_multiset([(7, "Ada", "F"), (7, "Bo", "M\r")])
    assert to_multiset(new_table("quarantine").read()) == to_multiset(
        [(7, 3, " "), (7, 5, "a,b,c")]
    )
