"""Check that the docs mention every query, config key, rule, mart, audit and stream."""

from dataclasses import fields
from pathlib import Path

import pytest

from meterlake.marts.registry import MARTS
from meterlake.plans.config import DatasetConfig, LakeConfig
from meterlake.quality.registry import AUDITS
from meterlake.quality.rules import RULES
from meterlake.queries import all_queries
from meterlake.streaming.registry import STREAMS

DOCS = Path(__file__).parent.parent / "docs"


@pytest.mark.parametrize(
    "page, names",
    [
        ("queries.md", list(all_queries())),
        (
            "configuration.md",
            [key.name for key in fields(LakeConfig) + fields(DatasetConfig)],
        ),
        *(
            ("configuration.md", registry.names())
            for registry in (RULES, MARTS, AUDITS, STREAMS)
        ),
    ],
)
def test_every_name_is_documented(page, names):
    text = (DOCS / page).read_text(encoding="utf-8")
    assert [name for name in names if f"`{name}`" not in text] == []
