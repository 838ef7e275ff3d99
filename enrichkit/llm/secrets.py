"""Secrets in texts: known forms, and strings that look drawn at random.

Besides three known forms, long strings are tested.  The encoding of a string
is inferred from its characters; under that encoding's alphabet a chi-squared
test of uniformity, a runs test and a serial correlation test must all accept
it as random.  A string also has to differ from ordinary text, whose letter
frequencies are those of the corpus.  The longer a string, the stronger that
evidence; the Benjamini-Hochberg rule, applied to each encoding and band of
lengths, bounds the share of ordinary strings among those reported.
"""

from __future__ import annotations

import hashlib
import math
import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.service import ship_package
from ..sources import workspace
from .hashing import map_texts

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
LONG = re.compile(r"[A-Za-z0-9+/_-]{20,}")
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
#: Encodings by their alphabets, the narrowest first.
ALPHABETS = {"hex": "0123456789abcdef", "HEX": "0123456789ABCDEF",
             "base32": LETTERS[:26] + "234567", "base36": LETTERS[26:62], "base64": LETTERS}
ACCEPT_RANDOM = 0.001
FALSE_SHARE = 0.01
#: Evidence is counted in tenths of a power of ten, up to this many.
STEPS = 600


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, end, kind)`` of the known forms, by start and then kind."""
    found = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), m.end(), kind) for kind, form in ((1, ACCESS), (2, HEX)) for m in form.finditer(text)]
    return sorted(found, key=lambda s: (s[0], s[2]))


def encoding(string: str) -> str:
    used = set(string)
    return next(name for name, alphabet in ALPHABETS.items() if used <= set(alphabet))


def upper_tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def randomness(places: np.ndarray, size: int) -> float:
    """The smallest p-value, times three, of the tests that ``places`` in an alphabet of ``size`` are random."""
    n = len(places)
    bins = min(8, size)
    counts = np.bincount(places * bins // size, minlength=bins)
    expected = n * np.bincount(np.arange(size) * bins // size, minlength=bins) / size
    chi = float(((counts - expected) ** 2 / expected).sum())
    free = bins - 1  # Wilson-Hilferty: the cube root of chi-squared over its degrees is near normal
    uniform = upper_tail(((chi / free) ** (1 / 3) - (1 - 2 / (9 * free))) / math.sqrt(2 / (9 * free)))
    high = places >= size / 2
    up = int(high.sum())
    down = n - up
    if not up or not down:
        return 0.0
    mean = 2 * up * down / n + 1
    spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    runs = 2 * upper_tail(abs(1 + int((high[1:] != high[:-1]).sum()) - mean) / spread)
    centred = places - places.mean()
    serial = 2 * upper_tail(abs(float((centred[1:] * centred[:-1]).sum() / (centred ** 2).sum())) * math.sqrt(n))
    return min(1.0, 3 * min(uniform, runs, serial))


def evidence(places: np.ndarray, text_shares: np.ndarray) -> int:
    """Tenths of a power of ten by which ordinary text is less likely to look this random.

    Compares a string's mean log-likelihood ratio (uniform against text) with
    that of text strings of the same length.
    """
    ratio = -np.log(text_shares * len(text_shares))
    mean = float((text_shares * ratio).sum())
    spread = math.sqrt(float((text_shares * (ratio - mean) ** 2).sum())) or 1e-9
    p = upper_tail((float(ratio[places].mean()) - mean) / spread * math.sqrt(len(places)))
    return min(STEPS, int(-10 * math.log10(p))) if p > 0 else STEPS


def band(length: int) -> int:
    """Lengths in bands that double: 20 to 31, 32 to 63, and so on."""
    return length.bit_length()


def find(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """``(doc_id, n_assign, n_access, n_hex, base_sha256, spans)`` of every document.

    ``spans`` lists ``kind:start:end`` in code points by start, then kind;
    ``base_sha256`` is the hash of that list without the kind ``random``.
    Null and empty texts have no spans, repeated rows the same ones.
    """
    spark = docs.sparkSession
    folder = workspace.run_folder(spark, "secrets")

    def scan(doc_id, text):
        string = text.decode("utf-8", "replace")
        known = base_spans(string)
        long = [(m.start(), m.group()) for m in LONG.finditer(string)]
        long = [(s, v) for s, v in long if not any(s < b and a < s + len(v) for a, b, _ in known)]
        letters = np.bincount(np.frombuffer(text, np.uint8), minlength=128)[[ord(c) for c in LETTERS]]
        return [[doc_id], [[s for s, _, _ in known]], [[e for _, e, _ in known]], [[k for _, _, k in known]],
                [[s for s, _ in long]], [[v for _, v in long]], [letters.tolist()]]

    map_texts(docs, scan, "doc_id bigint, starts array<int>, ends array<int>, kinds array<int>, "
              "long_starts array<int>, long array<string>, letters array<int>").write.parquet(f"{folder}/spans")
    rows = spark.read.parquet(f"{folder}/spans")
    total = rows.agg(*[F.sum(F.col("letters")[i]) for i in range(len(LETTERS))]).first()
    seen = {c: (n or 0) + 1 for c, n in zip(LETTERS, total)}
    shares = {name: np.array([seen[c] for c in a]) / sum(seen[c] for c in a) for name, a in ALPHABETS.items()}
    ship_package()

    def weigh(string: str) -> tuple[str, int] | None:
        """The string's group for false discoveries and its evidence, none if it isn't random."""
        string = string.replace("-", "+").replace("_", "/")
        name = encoding(string)
        places = np.array([ALPHABETS[name].index(c) for c in string])
        strength = evidence(places, shares[name]) if randomness(places, len(ALPHABETS[name])) > ACCEPT_RANDOM else 0
        return f"{name}:{band(len(string))}", strength

    @F.udf("struct<band:string,strength:int>", useArrow=True)
    def weighed(string):
        return weigh(string)

    # One row for each band and strength: a few thousand at most, whatever the corpus.
    counts = (rows.select(F.explode("long").alias("s")).select(weighed("s").alias("w")).select("w.*")
              .groupBy("band", "strength").count().collect())
    needed = thresholds([tuple(r) for r in counts], false_share)

    def report(batches):
        import pyarrow as pa
        for batch in batches:
            out = []
            for doc_id, starts, ends, kinds, at, long in zip(*(c.to_pylist() for c in batch.columns)):
                known = list(zip(starts, ends, kinds))
                more = []
                for start, string in zip(at, long):
                    group, strength = weigh(string)
                    if strength >= needed.get(group, STEPS + 1):
                        more.append((start, start + len(string), 3))
                base, every = (",".join(f"{KINDS[k]}:{s}:{e}" for s, e, k in spans)
                               for spans in (known, sorted(known + more, key=lambda x: (x[0], x[2]))))
                out.append((doc_id, *(kinds.count(k) for k in range(3)),
                            hashlib.sha256(base.encode()).hexdigest(), every))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 4 + [pa.string()] * 2)], names)

    names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    return rows.drop("letters").mapInArrow(
        report, "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string")


def thresholds(counts: list[tuple[str, int, int]], false_share: float) -> dict[str, int]:
    """The least evidence to report in each band, from ``(band, strength, count)``.

    Benjamini-Hochberg: of ``m`` strings, those with a p-value of at most
    ``p`` are reported for the largest ``p`` with ``p * m <= false_share *
    reported``.
    """
    out = {}
    for name in {b for b, _, _ in counts}:
        own = sorted(((s, n) for b, s, n in counts if b == name), reverse=True)
        m, above = sum(n for _, n in own), 0
        for strength, n in own:
            above += n
            if strength and 10 ** (-strength / 10) * m <= false_share * above:
                out[name] = strength
    return out


def find_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in the ``documents`` table."""
    return find(spark.read.parquet(f"{tables_dir}/documents.parquet"))
