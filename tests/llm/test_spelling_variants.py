import random
from collections import Counter

from churnlens.llm.spelling_variants import letter_runs, spelling_variants


def _near(a, b):
    """One letter inserted, deleted or replaced."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def _plain(counts):
    """Forms and roots from a comparison of all words."""
    known = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in known if _near(w, v)] for w in known}
    best = {w: min(near[w], key=lambda v: (-known[v], v)) for w in known if near[w]}
    form = {w: v for w, v in best.items() if known[v] >= 2 * known[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items()}


def test_variants_equal_a_comparison_of_all_words(spark):
    dice, counts = random.Random(11), Counter()
    for _ in range(60):
        word = "".join(dice.choices("abeé", k=dice.randrange(4, 9)))
        for n in (60, 20, 9, 4, 2):
            counts[word] += n
            at = dice.randrange(len(word) + 1)
            word = word[:at] + dice.choice(["", "b", "ü"]) + word[at + dice.randrange(2) :]
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,)] * 5
    found = spelling_variants(spark.createDataFrame(rows, "word string").repartition(5)).collect()
    plain = _plain(counts)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == plain and len(found) == len(plain)
    assert sum(form is not None for form, *_ in plain.values()) > 20 and any(r[1] != r[0] for r in plain.values() if r[0])


def test_runs_of_letters(spark):
    rows = [(1, "Été, l'ÀB x1y", "a"), (2, None, "b"), (3, "", None), (3, "ß" * 70_000, None)]
    found = letter_runs(spark.createDataFrame(rows, "doc_id long, text string, word string")).collect()
    assert [(r.doc_id, r.word) for r in found] == [(1, w) for w in ("Été", "l", "Àb", "x", "y")] + [(3, "ß" * 70_000)]


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
