# All texts in these rows are made up for the tests.

import random

from enrichkit.llm import decontamination

rng = random.Random(8)


def prose(n):
    return [f"w{rng.randrange(4000)}" for _ in range(n)]


def best_overlap(doc, item):
    """The most words of any 13 in a row that stand at the same places in both, and of the item as a whole if it is shorter."""
    best = 0
    for shift in range(-len(item), len(doc)):
        same = [0 <= shift + i < len(doc) and doc[shift + i] == w for i, w in enumerate(item)]
        best = max(best, *(sum(same[i:i + 13]) for i in range(max(1, len(item) - 12))))
    return best


def test_leaks_equal_brute_force(spark):
    items = [prose(rng.randint(15, 40)) for _ in range(12)] + [prose(n) for n in (3, 6, 8, 10, 11, 12)]
    docs = []
    for i in range(60):
        text, item = prose(60), rng.choice(items)
        start = rng.randrange(max(1, len(item) - 14))
        part = item[start:start + 15]
        for _ in range(i % 5):
            part[rng.randrange(len(part))] = "changed"
        docs.append(text[:20] + part + text[20:])
    docs.append(prose(30_000) + items[0] + prose(10))
    found = decontamination.leaks(
        spark.createDataFrame([(i, " ".join(d).upper()) for i, d in enumerate(docs)], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")).collect()
    want = {(i, k): best_overlap(d[-80:], t) for i, d in enumerate(docs) for k, t in enumerate(items) if len(t) >= 6}
    assert {(r.doc_id, r.item_id): r.n_matched for r in found} \
        == {(i, k): n for (i, k), n in want.items() if n >= min(11, len(items[k]))}


def test_a_phrase_that_all_documents_and_items_share(spark):
    shared = prose(15)
    docs = [(i, " ".join(prose(5) + shared + prose(5))) for i in range(1000)]
    items = [(i, " ".join(prose(5) + shared + prose(5))) for i in range(100)]
    found = decontamination.leaks(spark.createDataFrame(docs, "doc_id long, text string").repartition(8),
                                  spark.createDataFrame(items, "item_id long, text string"))
    assert found.where("n_matched = 13").count() == 100_000
