# All texts in these rows are made up for the tests.

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from enrichkit.llm.exact_dedup import exact_duplicates

SCHEMA = "doc_id long, text string, digest string, body string"
TEXTS = ["a b", "ab", " a\tb\r\n", "a\x0bb\x0c", "a\x0b\x0cb  ", "AB", "a b", "a b", "", None, " \n", "é e", "ée\x1f", "ée\x1f ",
         "long " * 20_000, "long" * 20_000, *["hot text"] * 60, *[f"one {i}" for i in range(30)]]


def expected(rows):
    """What stays of each group, worked out row by row; repeated rows are told apart by their place."""
    groups = defaultdict(list)
    for at, (doc_id, text, *_) in enumerate(rows):
        body = "".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r")
        groups[body].append((-len(text or ""), doc_id is None, doc_id or 0, at))
    want = []
    for body, members in groups.items():
        best = min(members)
        sha = hashlib.sha256(body.encode()).hexdigest()
        want += [(rows[m[3]][0], rows[best[3]][0], len(members), m == best, sha) for m in members]
    return sorted(want, key=str)


@pytest.mark.parametrize("digest", [None, lambda body: F.length(body) % 3, lambda body: body])
def test_equal_texts_keep_their_longest_row(spark, digest):
    rows = [(i * 7 % 101, t, "x", "y") for i, t in enumerate(TEXTS)]
    rows += [rows[3], rows[3], (None, "hot text", "x", "y"), (None, "only", "x", "y"), (None, "only", "x", "y")]
    found = exact_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5), digest)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected(rows)


def test_an_empty_table_has_no_duplicates(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
