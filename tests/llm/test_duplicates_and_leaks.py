import random

from churnlens.llm.components import connected_components
from churnlens.llm.decontamination import contained_items
from churnlens.llm.membership import possible_rows, remove_keys
from churnlens.llm.near_duplicates import duplicate_groups

WORDS = [a + b + c for a in "bdfgk" for b in "aeiou" for c in "lmnrs"]


def _sets(texts, k):
    found = {}
    for i, t in texts.items():
        w = (t or "").lower().split()
        found[i] = {tuple(w[j : j + k]) for j in range(len(w) - k + 1)} if len(w) >= k else {tuple(w)} if w else set()
    return found


def _groups(texts, k, percent):
    sets, root = _sets(texts, k), {i: i for i in texts}
    for a in sorted(texts):
        for b in texts:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return root


def test_groups_equal_all_pairs(spark):
    rng = random.Random(1)
    texts = {0: None, 1: "", 2: "two words", 3: "Two  WORDS", 4: "x", 5: " \n"}
    for base in range(6):
        words = rng.choices(WORDS, k=rng.choice([12, 60, 400]))
        for _ in range(8):
            texts[len(texts)] = " ".join(words)
            for _ in range(rng.choice([0, 1, len(words) // 60])):  # a chain of growing changes
                words[rng.randrange(len(words))] = rng.choice(WORDS)
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, component_id int")
    for k, percent in ((3, 85), (5, 80)):
        found = duplicate_groups(docs, shingle=k, percent=percent).collect()
        assert {r.doc_id: r.component_id for r in found} == _groups(texts, k, percent)
        assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in _sets(texts, k).items()}


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert duplicate_groups(none).count() == 0
    assert contained_items(none, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 102), (102, 101), (7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100, 102: 100}


def test_items_inside_long_documents(spark):
    rng = random.Random(2)
    items = {i: " ".join(rng.choices(WORDS, k=n)) for i, n in enumerate((9, 25, 60, 3))} | {4: None}
    filler = " ".join(rng.choices(WORDS, k=3000))
    damaged = items[2].split()
    damaged[30] = "changed"
    docs = {
        0: f"{filler} {items[0].upper()} {filler}",
        1: f"{items[1]} {items[0]}",
        2: f"{filler} {' '.join(damaged)}",
        3: filler,
        4: " ".join(items[1].split()[:12]),
        5: None,
    }
    found = contained_items(
        spark.createDataFrame(list(docs.items()), "doc_id long, text string"),
        spark.createDataFrame(list(items.items()), "item_id long, text string"),
    )
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 0), (1, 0), (1, 1), (2, 2)}


def test_items_shorter_than_a_shingle(spark):
    docs = [(0, "before ONE  two\nthree after"), (1, "one two"), (2, "two one three"), (3, "one two three"), (3, "one two three"), (4, None)]
    items = [(7, "one two three"), (8, "Three"), (9, " "), (9, None), (10, "one two four")]
    found = contained_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(0, 7, 1.0), (0, 8, 1.0), (2, 8, 1.0), (3, 7, 1.0), (3, 8, 1.0)]


def test_membership_bitmap_is_exact_after_the_join(spark):
    rows = spark.createDataFrame([(i if i else None, "x") for i in range(500)], "k long, v string")
    keys = spark.createDataFrame([(i,) for i in range(0, 500, 7)], "k long")
    assert {r.k for r in remove_keys(rows, "k", keys).collect()} == {None, *(i for i in range(500) if i % 7)}
    assert {r.k for r in possible_rows(rows, "k", keys).collect()} >= {i for i in range(7, 500, 7)}
