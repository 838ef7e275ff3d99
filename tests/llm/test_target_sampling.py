# All texts in these rows are made up for the tests.

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from enrichkit.llm import target_sampling

SCHEMA = "doc_id long, text string, score string, rank string"
rng = random.Random(3)


def prose(n, alphabet):
    return " ".join("".join(rng.choices(alphabet, k=rng.randint(1, 4))) for _ in range(n))


def rows():
    texts = [prose(rng.randint(1, 90), "abcXYZé0") for _ in range(300)]
    return [(i, t, "x", "y") for i, t in enumerate([None, "", "-- ..", prose(30_000, "abé"), "x1-Y2\x85z", *texts, *texts[:40]])]


def feature_buckets(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [crc32(r.encode()) % 10_000 for r in runs]


def expected(docs, target):
    held = {i: feature_buckets(t) for i, t, *_ in docs}
    s = Counter(b for _, found in held.values() for b in found)
    t = Counter(b for text in target for b in feature_buckets(text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1.0) * (s.total() + 10_000) / ((s[b] + 1.0) * (t.total() + 10_000))))
            for b in range(10_000)]
    out = {}
    for i, (n_words, found) in held.items():
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    fit = sorted((i for i, (n, _) in held.items() if n >= 20), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(fit[:25 * len(fit) // 100], 1):
        out[i][3] = rank
    return out


def test_draw_equals_a_plain_loop(spark):
    docs, target = rows(), [prose(50, "XYZ0"), "", None]
    items = spark.createDataFrame([(t, 1) for t in target], "text string, item_id int")
    found = target_sampling.draw(spark.createDataFrame(docs, SCHEMA).repartition(4), items)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {r[0]: list(r[1:]) for r in found.collect()} == expected(docs, target)


def test_repeated_rows_and_rows_without_an_id_get_ranks_of_their_own(spark):
    text = prose(40, "abc")
    docs = spark.createDataFrame([(i, text, "x", "y") for i in (None, None, 3, 3, 3, 4, 5, 6)], SCHEMA)
    target = docs.select("text")
    ranks = [r.rank for r in target_sampling.draw(docs, target, percent=100).collect()]
    assert sorted(ranks) == list(range(1, 9))
    assert target_sampling.draw(docs, target.limit(0)).where("rank is not null").count() == 2
    assert target_sampling.draw(docs, target, percent=0).where("rank is null").count() == 8
    assert target_sampling.draw(docs.limit(0), target).count() == 0


@pytest.mark.parametrize("take", [1, 30, 499, 500, 999, 1000])
@pytest.mark.parametrize("values", ["id", "id div 300", "7"])
def test_the_bracket_holds_the_cutoff_even_with_a_coarse_sketch(spark, take, values):
    scores = spark.range(1000).select(F.expr(values).cast("bigint").alias("score"))
    low, high, above = target_sampling.bracket(scores, take, 1000, accuracy=5)
    ordered = sorted((r.score for r in scores.collect()), reverse=True)
    assert (low is None or low <= ordered[take - 1]) and (high is None or ordered[take - 1] <= high)
    assert above == sum(high is not None and s > high for s in ordered) < take
