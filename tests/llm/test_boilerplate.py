"""Tests for removing boilerplate lines repeated across a host's pages."""

import re

from meterlake.llm import queries
from meterlake.llm.boilerplate import (
    host_of,
    remove_boilerplate_lines,
    without_boilerplate,
)
from meterlake.llm.crosscheck import get_query_sql
from meterlake.session import create_small_dataframe
from tests.compare import assert_same_rows
from tests.llm import corpus

DOCS_SCHEMA = "doc_id long, source string, text string"


def test_removes_only_lines_above_host_frequency_threshold(spark):
    cases = [
        (1, "a", "menu\nhalf\n\none", "half\n\none", 1),
        (2, "a", " menu\r\nhalf\n\nmenu", "half\n", 2),
        (3, "a", "menu", "", 1),
        (4, "a", None, None, 0),
        (5, "b", "menu\nmenu\nmenu", "menu\nmenu\nmenu", 0),
        (6, "b", "", "", 0),
        (7, None, "menu", "menu", 0),
        (8, None, "menu", "menu", 0),
        (9, "c", "twice", "", 1),
        (9, "c", "twice", "", 1),
        (None, "d", "top\nfirst", "first", 1),
        (None, "d", "second\ntop", "second", 1),
    ]
    docs = create_small_dataframe(spark, [case[:3] for case in cases], DOCS_SCHEMA)
    result = remove_boilerplate_lines(docs, max_page_share=0.5, min_pages=2)
    expected = [(case[0], *case[3:]) for case in cases]
    assert_same_rows(result.select("page.doc_id", "page.text", "n_removed"), expected)


def test_preserves_columns_of_long_pages_and_drops_emptied_pages(spark):
    boilerplate = "\n".join(f"line {number}" for number in range(60_000))
    rows = [
        (1, "HTTP://A.example/1", f"{boilerplate}\né"),
        (2, "http://a.example/2", boilerplate),
    ]
    rows += [(3, "https://a.example:8/", f"own\n{boilerplate}"), (4, "no url", " ")]
    docs = create_small_dataframe(spark, rows, DOCS_SCHEMA).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs = corpus.with_conflicting_columns(
        docs, "page", "host", "lines", "dropped", "n_removed"
    )
    result = without_boilerplate(docs, host_of("source"))
    assert result.dtypes == docs.dtypes
    expected = [(1, "é", 1, "extra"), (3, "own", 3, "extra"), (4, " ", 1, "extra")]
    assert_same_rows(result.select("doc_id", "text", "n_chars", "page"), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        without_boilerplate(create_small_dataframe(spark, [], DOCS_SCHEMA)).collect()
        == []
    )


def test_query_matches_reference_sql_without_python_udfs(spark, sample_dir, capsys):
    result = queries.boilerplate_lines(spark, sample_dir)
    corpus.assert_matches_corpus_sql(
        result, sample_dir, get_query_sql(queries.boilerplate_lines)
    )
    result.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
