import random
import time

import pytest

from churnlens.llm import toxicity

LABELLED = "text string, toxic int"


def _scores(spark, rows):
    """Learn from ``rows`` and score them."""
    given = spark.createDataFrame(rows, LABELLED).repartition(4)
    found = toxicity.score_toxicity(given, toxicity.fit_toxicity(given))
    return [(r.text, r.toxic, r.score) for r in found.collect()]


# The texts below are made up for the tests.
@pytest.mark.parametrize(
    "rows",
    [
        [("a calm day by the lake", 0)] * 20 + [("you awful zorgon", 1)],
        [("a calm day", 0), ("", 0), (None, 0)],
        [("you awful zorgon", 1)] * 3,
        [("unlabelled", None)],
        [],
    ],
    ids=["one toxic text", "no toxic text", "only toxic texts", "no labels", "no rows"],
)
def test_few_labels_give_a_score_to_every_row(spark, rows):
    found = _scores(spark, rows)
    assert len(found) == len(rows) and all(0 <= score <= 1 for _, _, score in found)


def test_repeated_toxic_words_are_learned(spark):
    rows = [(f"a calm day {i} by the lake", 0) for i in range(60)] + [(f"you awful zorgon number {i}", 1) for i in range(30)]
    assert all((score >= 0.5) == (toxic == 1) for _, toxic, score in _scores(spark, rows))


def _plain_total(model, text):
    """Every entry and exception tried at every word start."""
    folded = toxicity.fold(text)
    starts = [i for i, c in enumerate(folded) if c == " "]

    def spans(phrase):
        return [(i, i + len(phrase)) for i in starts if folded.startswith(phrase, i)]

    excused = [s for phrase in model.exceptions for s in spans(f" {phrase} ")]
    hits = [(span, weight) for entry, weight in model.lexicon.items() for span in spans(f" {entry}")]
    return sum(weight for (a, b), weight in hits if not any(x <= a and b <= y for x, y in excused))


def test_matches_equal_a_search_at_every_word(spark):
    model = toxicity.ToxicityModel({"zorg": 2.0, "blap ": 3.0, "blapper": 1.5}, ("zorg blap", "blap blap zorg", "good zorgon"))
    dice = random.Random(5)
    for _ in range(300):
        text = " ".join(dice.choices(["zorg", "blap", "blapper", "zorgon", "good", "x"], k=dice.randrange(12)))
        total = toxicity.math.expm1(model.features(text)[0])
        assert total == pytest.approx(_plain_total(model, text)), text


def test_time_grows_in_proportion_to_the_text():
    model = toxicity.ToxicityModel({"zorg": 2.0}, ("good zorg",))

    def seconds(words):
        text, began = "good zorg " * words, time.process_time()
        assert model.features(text)[0] == 0
        return time.process_time() - began

    seconds(100)
    assert seconds(200_000) < 100 * max(seconds(10_000), 0.002)
