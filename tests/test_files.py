"""Check that staging and landing are lossless. The edge-case strings are synthetic."""

import itertools
from datetime import date

import pytest

from quayline.operators.upkeep import unused_folders
from quayline.sources.landing import LandingFolder
from tests.support import at, to_multiset, make_df


def test_landing_preserves_bytes_and_is_idempotent(spark, tmp_path):
    bodies = {-1: "no line end", 2: "\ufeffa\r\n\r\né\r", 3: "", 4: None}
    landing = LandingFolder(spark, str(tmp_path / "landing 100%"), ".csv")
    assert landing.read("id").isEmpty()
    for _ in range(2):
        landing.land(make_df(spark, bodies.items(), "id BIGINT, body STRING"), "id")
    written_bodies = {
        int(file.stem): file.read_bytes().decode() for file in tmp_path.rglob("*.*")
    }
    assert written_bodies == {
        key: body for key, body in bodies.items() if body is not None
    }
    assert to_multiset(landing.read("id")) == to_multiset(
        (key, body) for key, body in bodies.items() if body
    )
