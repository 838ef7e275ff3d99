# All texts, secrets and labels in these rows are made up for the tests.

import hashlib
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from enrichkit.llm import (components, decontamination, mixing, quality_rules, rule_ensemble, secrets, sharding,
                           shared_runs, simhash, substring_dedup, suffix_dedup, url_filter)

SCHEMA = "doc_id long, text string, source string, anchor string, size string"
rng = random.Random(5)
VOCABULARY = ["".join(rng.choices("abcdeéßñ", k=rng.randint(1, 9))) for _ in range(900)]


def words(n: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=n))


def texts() -> list[str | None]:
    """Prose with copies, near copies, shared passages, runs of one letter, nothing, and one long text."""
    passage, long = words(60), words(30_000)
    base = [words(rng.randint(1, 200)) for _ in range(30)]
    near = base[0].split()
    near[len(near) // 2] = "changed"
    return [None, None, "", " \n\t", "a", "a" * 400, "ab " * 150, *base, base[3], base[3], " ".join(near),
            f"{words(40)}\n{passage} {words(9)}", f"{passage}\n{words(50)}", f"x{passage}", f"{passage} {passage}",
            long, long[5000:90_000], "\x85word word \x1f", *[f"{passage[:150]} {i}" for i in range(20)]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 11 == 3 else f"s{i % 4}", "x", "y") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).persist()


@pytest.fixture(scope="module")
def by_id(docs):
    return {r.doc_id: (r.text or "").encode() for r in docs.collect()}


def odd_rows(spark):
    """A null doc_id, a repeated row, and one doc_id with two texts."""
    text = words(80)
    return spark.createDataFrame([(None, text, None, "x", "y"), (None, None, "s", "x", "y"), (3, text, "s", "x", "y"),
                                  (3, text, "s", "x", "y"), (4, "one", "s", "x", "y"), (4, text, "s", "x", "y")], SCHEMA)


@pytest.mark.parametrize("run", [
    suffix_dedup.remove_repeats, substring_dedup.remove_passages, simhash.near_duplicates, quality_rules.judge,
    secrets.find, mixing.mix, sharding.shard,
    lambda docs: rule_ensemble.score(docs, docs.select("doc_id", F.lit(None).cast("int").alias("quality")))])
def test_odd_and_empty_tables_give_a_row_for_each_row(spark, run):
    rows = odd_rows(spark)
    assert run(rows).count() == 6
    assert run(rows.limit(0)).count() == 0


def test_searches_take_odd_and_empty_tables(spark):
    rows = odd_rows(spark)
    items = rows.select(F.col("doc_id").alias("item_id"), "text", "source")
    found = {tuple(r)[:2] for r in decontamination.leaks(rows, items).collect()}
    assert found == {(i, k) for i in (None, 3, 4) for k in (None, 3, 4)}
    assert decontamination.leaks(rows.limit(0), items).count() == decontamination.leaks(rows, items.limit(0)).count() == 0
    pages = rows.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url"), F.lit("x").alias("tokens"), "anchor")
    assert url_filter.judge(pages).count() == 6
    assert url_filter.judge(pages.limit(0)).count() == 0


def test_suffix_dedup_equals_brute_force(docs, by_id):
    seen, want = set(), {}
    for i, text in sorted(by_id.items()):
        gone = np.zeros(len(text) + 1, bool)
        for p in range(len(text) - 99):
            piece = text[p:p + 100]
            if piece in seen:
                gone[p:p + 100] = True
            seen.add(piece)
        kept = bytes(b for b, g in zip(text, gone) if not g)
        runs = int(np.diff(gone.astype(int), prepend=0).clip(0).sum())
        want[i] = (len(text), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(), kept)
    for crowded in (suffix_dedup.CROWDED, 1):
        assert {r[0]: tuple(r)[1:] for r in suffix_dedup.remove_repeats(docs, crowded).collect()} == want


def test_suffix_dedup_spreads_the_text_around_a_common_line(spark):
    line = "a line of fifty-three bytes that very many texts hold"
    texts = [(i, hashlib.sha512(b"%d" % i).hexdigest() + line + hashlib.sha512(b"-%d" % i).hexdigest())
             for i in range(500)]
    docs = shared_runs.identified(spark.createDataFrame(texts, "doc_id long, text string"))

    def largest(crowded):
        return suffix_dedup.bucketed_pieces(docs, crowded).groupBy("bucket").count().agg(F.max("count")).first()[0]

    assert largest(suffix_dedup.CROWDED) > 100
    assert largest(10) <= 10


def test_every_two_places_have_a_common_shift():
    table = suffix_dedup.shifts()
    assert table.max() < suffix_dedup.PERIOD <= suffix_dedup.PREFIX


def test_substring_dedup_equals_brute_force(docs, by_id):
    split = {i: t.split() for i, t in by_id.items()}
    often = Counter(tuple(w[p:p + 35]) for w in split.values() for p in range(len(w) - 34))
    want = {}
    for i, w in split.items():
        gone = set()
        for p in range(len(w) - 34):
            if often[tuple(w[p:p + 35])] > 1:
                gone.update(range(p, p + 35))
        kept = b" ".join(x for p, x in enumerate(w) if p not in gone)
        want[i] = (len(w), len(gone), hashlib.sha256(kept).hexdigest(), kept.decode())
    assert {r[0]: tuple(r)[1:] for r in substring_dedup.remove_passages(docs).collect()} == want


def test_long_words_made_to_look_alike_stay_apart(spark):
    turn = "".join("ab"[i.bit_count() % 2] for i in range(1024))  # polynomials modulo 2**64 cannot tell this from its opposite
    rows = [(1, " ".join([turn] * 35)), (2, " ".join([turn.translate({97: "b", 98: "a"})] * 35))]
    found = substring_dedup.remove_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.n_removed for r in found] == [0, 0]


def plain_fingerprint(text: bytes) -> int:
    w = text.lower().split()
    shingles = [b" ".join(w[i:i + 4]) for i in range(max(1, len(w) - 3))] if w else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, links) -> dict:
    """The smallest member of every node's component."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_simhash_equals_brute_force(docs, by_id):
    prints = {i: plain_fingerprint(t) for i, t in by_id.items()}
    want = groups(prints, [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 4])
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in got} == {i: (prints[i], want[i]) for i in prints}


def test_fingerprint_links_lose_no_group(spark):
    start = [rng.getrandbits(64) for _ in range(60)]
    many = set(start)
    for _ in range(600):
        x = rng.choice(sorted(many))
        for _ in range(rng.randint(1, 6)):
            x ^= 1 << rng.randrange(64)
        many.add(x)
    signed = {x: x - (1 << 64) if x >> 63 else x for x in many}
    found = simhash.near_groups(spark.createDataFrame([(v,) for v in signed.values()], "fingerprint long")).collect()
    want = groups(signed.values(), [(signed[a], signed[b]) for a, b in combinations(many, 2) if (a ^ b).bit_count() <= 4])
    assert dict(map(tuple, found)) == want


def test_a_large_group_of_near_copies_gives_few_links(spark):
    base = rng.getrandbits(62)
    prints = {base ^ 1 << a ^ 1 << b for a in range(62) for b in range(62)}
    labelled = spark.createDataFrame([(p, p) for p in prints], "fingerprint long, label long")
    masks = simhash.grids(simhash.DISTANCE)
    first = simhash.links(labelled, masks[::18]).count()
    joined = simhash.near_groups(labelled.select("fingerprint"))
    assert joined.select("label").distinct().count() == 1
    assert first < 4 * len(prints) and simhash.links(joined, masks).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 200)]
    got = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert dict(map(tuple, got)) == groups({n for link in links for n in link}, links)


def test_quality_counts_and_shared_lines(spark):
    own = ["# first * line of this text here now " + words(5) + f"\n{words(12)}" for _ in range(30)]
    rows = [(i, "Shared by ALL\nshared  by all of them in this host\n" + (t if i else "x y"), "h")
            for i, t in enumerate(own)]
    rows += [(90, "one two three four five " * 4, "h"), (91, None, "h"), (92, "a b\na b\n\n\n" + words(20), None)]
    got = {r.doc_id: r for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string"))
           .collect()}
    assert not got[0].kept and not got[0].base_failed and got[0].n_left == 2
    assert all(got[i].kept and got[i].n_symbols == 2 for i in range(1, 30))
    assert (got[90].n_words, got[90].n_repeat_words, got[90].base_failed) == (20, 20, True)
    assert (got[91].n_words, got[91].kept, got[92].n_dup_lines, got[92].kept) == (0, False, 1, True)
    assert got[92].word_chars == sum(len(w) for w in rows[-1][1].split())


def test_repeated_lines_go_from_a_large_host_too(spark):
    rows = [(i, f"{words(12)}\n" + ("\n".join(["this work is under a free licence"] * 12) if i < 25 else "thank you\n" * 40
                                    if i < 50 else words(5))) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit("h"))
    left = {r.doc_id: r.n_words - r.n_left for r in quality_rules.judge(docs).collect()}
    assert all(left[i] == (84 if i < 25 else 0) for i in left)


def test_secrets_keep_known_forms_and_add_random_strings(spark):
    random_string = "".join(rng.choices(secrets.LETTERS[:62], k=44))
    text = (f"é Password = 'hunter2hunter2' AKIA{'Q7' * 8} {'0af3' * 6} secret=abc token=secret=abcdef "
            f"{'thequickbrownfox' * 3} {random_string}")
    prose = "the quick brown fox jumps over the lazy dog and waits "
    rows = [(1, text), (2, None), *[(i, prose * i) for i in range(3, 40)]]
    got = {r.doc_id: r for r in secrets.find(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    base, start = "assign:2:28,access:30:50,hex:51:75,assign:87:106", text.index(random_string)
    assert got[1].spans == f"{base},random:{start}:{start + 44}"
    assert got[1].base_sha256 == hashlib.sha256(base.encode()).hexdigest()
    assert (got[1].n_assign, got[1].n_access, got[1].n_hex, got[2].spans) == (2, 1, 1, "")


def test_masks_survive_any_two_changed_words():
    for changed in combinations(range(decontamination.WINDOW), decontamination.CHANGED):
        assert any(not set(changed) & {p + m for m in mask} for mask in decontamination.MASKS
                   for p in range(decontamination.WINDOW - mask[-1]))


def test_changed_benchmark_passages_are_found(spark):
    items = [words(30) for _ in range(5)]
    rows = []
    for i in range(40):
        w = items[i % 5].split()
        for p in rng.sample(range(30), i // 10):
            w[p] = "other"
        rows.append((i, f"{words(20)} {' '.join(w).upper() if i % 2 else ' '.join(w)} {words(20)}"))
    rows += [(i, words(200)) for i in range(40, 80)] + [(80, None), (81, " ".join(items[0].split()[:9]))]
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, ""), (9, "too short")], "item_id long, text string")
    ascii_only = [(i, t) for i, t in rows if not t or i % 2 == 0 or i >= 40 or t.isascii()]
    found = decontamination.leaks(spark.createDataFrame(ascii_only, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i % 5) for i, _ in ascii_only if i < 40}


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, " ".join(["w"] * rng.randint(0, 40)), [None, "b", "a", "hot", "hot", "hot"][i % 6]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first = {r.doc_id: r for r in mixing.mix(docs).collect()}
    assert {i: r.taken for i, r in first.items()} == {r.doc_id: r.taken for r in mixing.mix(docs.repartition(3)).collect()}
    taken, size = Counter(), Counter()
    for i, text, source in rows:
        assert first[i].size == len(text.split()) and first[i].taken in (0, first[i].size, 2 * first[i].size)
        taken[source] += first[i].taken
        size[source] += first[i].size
    left, weights, target = 1.5 * sum(size.values()), {"a": 5, "b": 2, "hot": 1, None: 5}, {}
    while weights:
        rate = left / sum(weights.values())
        full = [s for s in weights if rate * weights[s] > 2 * size[s]]
        for s in full or list(weights):
            target[s] = 2 * size[s] if full else rate * weights[s]
            left -= target[s]
            del weights[s]
    for i, _, source in rows:
        assert first[i].target == pytest.approx(target[source])
    assert all(abs(taken[s] - target[s]) <= 40 for s in size)


def test_one_very_long_document_does_not_spoil_the_mix(spark):
    rows = [(i, "w " * (4000 if i < 3 else 20 + i % 50), "abc"[i % 3]) for i in range(900)]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    taken = Counter()
    for r in got:
        taken["abc"[r.doc_id % 3]] += r.taken
    target = {"abc"[r.doc_id % 3]: r.target for r in got}
    assert all(abs(taken[s] - target[s]) <= 70 for s in target)


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rows = [(i, f"text {i % 70}" if i < 200 else f"own {i}") for i in range(1003)] + [(2000 + i, None) for i in range(9)]
    got = sharding.shard(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    slots, place = defaultdict(list), {r.doc_id: r.shard for r in got}
    for r in got:
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == [126] * 4 + [127] * 4
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len({place[i] for i in range(k, 200, 70)}) == 1 for k in range(70))
    assert len({place[2000 + i] for i in range(9)}) == 1


def test_a_group_larger_than_a_shard_is_split(spark):
    got = sharding.shard(spark.createDataFrame([(i, "same") for i in range(101)], "doc_id long, text string"))
    assert sorted(r["count"] for r in got.groupBy("shard").count().collect()) == [12] * 3 + [13] * 5


@pytest.mark.parametrize("sizes", [[2] * 400, [270] + [2] * 135 + [1] * 260, [50] * 8 + [30] * 8 + [20] * 8,
                                   [3] * 8 + [2] * 12, [300] + [40] * 8 + [20] * 8])
def test_groups_that_fit_in_a_shard_stay_whole(spark, sizes):
    rows = [(f"text {k}",) for k, n in enumerate(sizes) for _ in range(n)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string")
    got = sharding.shard(docs).collect()
    held, places = Counter(r.shard for r in got), defaultdict(set)
    for r in got:
        places[rows[r.doc_id]].add(r.shard)
    assert len(got) == len(rows) and max(held.values()) - min(held.values()) <= 1
    assert not [k for k, n in enumerate(sizes) if n <= len(rows) // 8 and len(places[f"text {k}",]) > 1]


def test_urls(spark):
    urls = ["http://A.net/x?q=1", "https://www.Example.net/en/a", "https://example.net/En/a", "http://x.org/fr/1#t",
            "http://x.example.com/de/2", "http://badexample.com/de/z", "no address", None, "http://y.org", "http://z.net"]
    urls += [f"http://h{i}.net/spam/{i}" for i in range(40)] + [f"http://h{i}.example.com/de/spam/{i}" for i in range(40)]
    urls += ["http://new.org/spam/1"]
    got = [tuple(r)[1:5] for r in url_filter.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"))
           .orderBy("page_id").collect()]
    assert got[:8] == [("a.net", "/x", "net/", "block"), ("www.example.net", "/en/a", "example.net/en/", "allow"),
                       ("example.net", "/En/a", "net/", "block"), ("x.org", "/fr/1", "org/fr/", "allow"),
                       ("x.example.com", "/de/2", "example.com/de/", "block"), ("badexample.com", "/de/z", None, "allow"),
                       ("", "", None, "allow"), ("", "", None, "allow")]
    assert got[8] == ("y.org", "", None, "allow")
    assert got[-1] == ("new.org", "/spam/1", None, "block")


def test_what_blocked_and_other_pages_share_blocks_no_url(spark):
    urls = [f"http://h{i}.example.{top}/{language}/news/{i}" for i in range(60) for top in ("net", "com", "org")
            for language in ("de", "es")]
    got = url_filter.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    assert Counter((r.rule, r.verdict) for r in got) == {("net/", "block"): 120, ("example.com/de/", "block"): 60,
                                                         (None, "allow"): 180}


def test_rule_ensemble_learns_and_ignores_held_out_rows(spark):
    rows = [(i, words(60) if i % 3 else "BUY *** " * 20, int(i % 3 > 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    got = rule_ensemble.score(docs, docs.select("doc_id", "quality")).collect()
    held = [r for r in got if r.held_out]
    assert 80 < len(held) < 220 and all(r.predicted == int(r.doc_id % 3 > 0) for r in held)
    flipped = docs.select("doc_id", F.when(rule_ensemble.held_out(), 1 - F.col("quality")).otherwise(F.col("quality"))
                          .alias("quality"))
    assert sorted(got) == sorted(rule_ensemble.score(docs, flipped).collect())
    good = rule_ensemble.accepted(docs, docs.select("doc_id", "quality"))
    assert {r.doc_id for r in good.collect()} == {r.doc_id for r in got if r.predicted}
