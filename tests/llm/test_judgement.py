import random

import numpy as np

from corpus_pipeline import keep_one_of_near_duplicates
from vetta.llm.language_id import identify_language, training_texts
from vetta.llm.near_dedup import near_duplicates
from vetta.llm.quality import fit, judge, posterior


def test_estimated_accuracies(spark):
    rng = np.random.default_rng(3)
    truth = rng.random(4000) < 0.3
    ballots = np.stack([np.where(rng.random(4000) < a, truth, ~truth).astype(int) for a in (0.95, 0.8, 0.7, 0.9)], axis=1)
    ballots[rng.random(ballots.shape) < 0.2] = -1
    chance, accuracy = posterior(ballots)
    assert ((chance > 0.5) == truth).mean() > 0.95
    assert np.abs(accuracy.mean(axis=1) - [0.95, 0.8, 0.7, 0.9]).max() < 0.05


def test_held_out_quality(spark, table):
    labels = table("labels", "sf0.1")
    docs = table("documents", "sf0.1").join(labels, "doc_id").selectExpr("doc_id", "text", "quality = 0 as junk", "toxic = 1 as toxic", "quality = 0 or toxic = 1 as bad")
    got = judge(docs.where("doc_id % 2 = 1"), docs.select("doc_id", "text"), docs.where("doc_id % 2 = 0")).select("bad", "rejected").collect()
    assert sum(r.bad == r.rejected for r in got) > 0.97 * len(got)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "!?")], "doc_id long, text string")
    assert all(r.rejected for r in judge(odd, docs, docs.limit(0)).collect())


def test_held_out_language(spark, table):
    docs = table("documents", "sf0.01")
    got = identify_language(docs.where("doc_id % 2 = 1"), docs.where("doc_id % 2 = 0")).collect()
    assert sum(r.lang == r.lang_pred for r in got) > 0.97 * len(got)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in identify_language(odd, docs).collect()} == {("und", 0.0)}


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(7)
    base = [[f"w{rng.randrange(999)}" for _ in range(80)] for _ in range(4)]
    rows = [(0, None), (1, ""), (2, "A b"), (3, "a  B")]
    for i in range(4, 90):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(80)] = f"x{rng.randrange(9)}"
        rows.append((i, " ".join(words)))
    sets = {i: {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if (w := (t or "").lower().split()) else set() for i, t in rows}
    component = {i: i for i in sets}
    for _ in rows:
        for i in sets:
            for j in sets:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    component[i] = min(component[i], component[j])
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), c, c == i) for i, c in component.items()}


def test_similar_pairs_within_a_family_on_one_template(spark):
    rows = []
    for i in range(200):
        words = [f"w{k}" for k in range(300)]
        for k in range(20, 290, 30):
            words[k] = f"x{i}-{k}"
        words[20] = f"x{i // 2}"
        rows.append((i, " ".join(words)))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i, _ in rows}


def test_copies_of_a_text_do_not_fill_the_language_sample(spark):
    texts = [f"text number {i} " + "word " * 40 for i in range(20)]
    labelled = spark.createDataFrame([(t, "en") for t in texts for _ in range(200)], "text string, lang string")
    assert sorted(training_texts(labelled)["en"].split("\n")) == sorted(texts)


def test_copies_of_a_text_are_one_example_of_quality(spark):
    rows = [(f"plain words of text {i}", 0, 0) for i in range(20)] + [(f"LOUD WORDS!!! $$$ ### {i}", 1, 0) for i in range(20)]

    def centre(rows):
        docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, junk int, toxic int")
        return fit(docs, docs, rows=40).centre

    assert np.allclose(centre([r for r in rows for _ in range(50)]), centre(rows))


def test_kept_documents_differ_in_five_word_shingles(spark):
    words = [f"w{i}" for i in range(42)]
    rows = [(1, " ".join(words)), (2, " ".join([*words[:20], "other", *words[21:]])), (3, " ".join(words))]
    kept = keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), None)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]
