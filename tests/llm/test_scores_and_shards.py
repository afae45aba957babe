import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.llm import language_id, language_model, quality_cotraining, quality_outliers, toxicity
from churnlens.llm.shard_tree import shard_of, shard_tree, with_slots
from churnlens.llm.store import read_table

ODD = [(1, None, None, None, None), (2, "", "", "", 0), (3, "1234 !!", "xx", "s", -5), (4, "a" * 200_000, None, "s", 1), (4, "a b", "en", "s", 3)]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.01")


def _labelled(spark, folder, name):
    rows = read_table(spark, folder, "labels").select("doc_id", F.col(name).alias("truth"))
    return rows


def test_toxicity_on_held_out_labels(spark, small):
    found = toxicity.toxicity_scores(spark, small).join(_labelled(spark, small, "toxic"), "doc_id").where("held_out").toPandas()
    assert (found.predicted == found.truth).mean() > 0.93


def test_toxic_words_in_disguise_and_exceptions():
    model = toxicity.ToxicityModel({toxicity.fold("idiot").strip() + " ": 5.0}, (toxicity.fold("idiot board").strip(),))
    for text in ("an idiot!", "an 1d10t", "an IDIÓT$$$", "an іdіоt"):
        assert model.features(text)[0] > 0, text
    assert model.features("the idiot board")[0] == model.features("idiotic")[0] == model.features("")[0] == 0


def test_language_on_held_out_rows_and_odd_texts(spark, small):
    docs = read_table(spark, small, "documents")
    found = language_id.language_predictions(spark, small).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").toPandas()
    assert (found.lang_pred == found.lang).mean() > 0.97
    odd = language_id.predict_languages(spark.createDataFrame(ODD, SCHEMA), language_id.fitted_model(docs)).collect()
    assert [r.language.lang_pred == "und" for r in odd] == [True, True, True, False, False]
    assert all(0 <= r.language.score <= 1 for r in odd)


def test_a_rare_language_is_learned_whatever_the_size(spark, monkeypatch):
    # Texts made up for the test: one in a thousand is not English.
    monkeypatch.setattr(language_id, "FIT_TEXTS", 20)
    rows = [(i, "the house and the garden of the old man", "en") for i in range(3000)]
    rows += [(3000 + i, "talo ja vanhan miehen puutarha", "fi") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fitted_model(docs)
    assert model.languages == ["en", "fi"]
    asked = spark.createDataFrame([("vanhan puutarha",), ("the old garden",), ("² ½ 12",), ("",), (None,)], "text string")
    assert [r.language.lang_pred for r in language_id.predict_languages(asked, model).collect()] == ["fi", "en", "und", "und", "und"]


def test_language_model_beats_its_baseline(spark, small):
    found = language_model.language_model_scores(spark, small).toPandas()
    held_out = found[found.held_out]
    assert held_out.score.sum() > held_out.base_score.sum()
    texts = read_table(spark, small, "documents").select("doc_id", "text").toPandas().set_index("doc_id").text
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = {i: [*t.translate(low).split(), None] for i, t in texts.items() if not any(c in t for c in "\x1c\x1d\x1e\x1f\x85\xa0")}
    seen = Counter(w for i in found[~found.held_out].doc_id for w in tokens[i])
    total = np.log10(sum(seen.values()) + len(seen) + 1)
    for r in found.head(50).itertuples():
        assert r.base_score == pytest.approx(sum(np.log10(seen[w] + 1) - total for w in tokens[r.doc_id]))


def test_language_model_trains_on_every_training_document(spark, scratch, monkeypatch):
    docs = spark.range(6_000).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"))
    docs.write.parquet(f"{scratch}/documents.parquet")
    given = []

    def untrained(docs, vocabulary):
        given.append(docs.count())
        return language_model.start_network(vocabulary.weights, vocabulary.first)

    monkeypatch.setattr(language_model, "fit_network", untrained)
    found = language_model.language_model_scores(spark, scratch)
    assert given == [found.where("not held_out").count()]


def test_language_model_splits_texts_once_for_all_passes(spark):
    rows = spark.createDataFrame([(i, "the old house " * (i % 5)) for i in range(40)], "doc_id long, text string")
    vocabulary = language_model.build_vocabulary(language_model.count_tokens(rows))
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for b in batches:
            read.add(len(b))
            yield b

    network = language_model.fit_network(rows.mapInPandas(counted, rows.schema), vocabulary)
    assert language_model.PASSES > 1 and read.value == 40
    assert np.isfinite(network.words).all()


def test_quality_views(spark, small):
    found = quality_cotraining.quality_scores(spark, small).join(_labelled(spark, small, "quality"), "doc_id").where("held_out").toPandas()
    assert (found.kept == (found.truth == 1)).mean() > 0.95
    odd = spark.createDataFrame(ODD, SCHEMA)
    views = quality_cotraining.quality_views(odd)
    assert quality_cotraining.score_quality(views, None).where("kept").count() == len(ODD)
    labels = spark.createDataFrame([(i, i % 2) for i in range(5)], "doc_id long, quality int")
    assert quality_cotraining.fit_quality(views.limit(0), labels) is None


def test_statistics_and_outliers(spark):
    text = "a b c d e f g h x a b c d e f g h\nsame #line\n\nsame #line"
    rows = [(0, text, "en", "s", 1), *ODD]
    stats = quality_outliers.text_statistics(spark.createDataFrame(rows, SCHEMA))
    first = stats.where("doc_id = 0").first()
    assert (first.n_words, first.word_chars, first.n_symbols, first.n_dup_lines, first.n_repeat_words) == (21, 35, 2, 1, 16)
    assert quality_outliers.outlier_distances(stats.drop("text")).count() == len(rows)
    assert quality_outliers.outlier_distances(stats.drop("text").limit(0)).count() == 0


def test_small_groups_are_judged_by_all_rows_of_their_language_or_table(spark):
    # Made-up counts: ordinary texts from a large source, and poor ones from a rare source and a rare language.
    kind = "doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, n_repeat_words long, n_capitals long"
    clean = [(i, "en", "large", 300 + i % 97, 1500 + 5 * (i % 97) + i % 31, i % 3, i % 5, 20 + i % 11) for i in range(400)]
    poor = [(1000 + i, *where, 300, 1500, 700 + i, 0, 700) for i, where in enumerate([("en", "rare")] * 5 + [("xx", "other")] * 5)]
    found = quality_outliers.outlier_distances(spark.createDataFrame(clean + poor, kind)).toPandas().set_index("doc_id").distance
    assert len(found) == 410
    assert (found[found.index >= 1000] > quality_outliers.CUTOFF).all() and (found[found.index < 1000] <= quality_outliers.CUTOFF).all()


def test_growth_moves_documents_only_into_the_new_shard(spark):
    keys = spark.range(20_000).withColumnRenamed("id", "doc_id")
    placed = keys.select("doc_id", *[shard_of(F.col("doc_id"), shard_tree(n)).alias(f"s{n}") for n in (40, 41, 42)]).toPandas()
    assert set(placed.s40) == set(range(40)) and placed.s40.value_counts().between(380, 620).all()
    assert set(placed[placed.s40 != placed.s41].s41) == {40} and set(placed[placed.s41 != placed.s42].s42) == {41}
    slots = with_slots(keys.select("doc_id", (F.col("doc_id") % 3).alias("shard"))).toPandas()
    for _, group in slots.groupby("shard"):
        assert sorted(group.slot) == list(range(len(group)))
