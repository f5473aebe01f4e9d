import random

from vetta.llm.language_id import CrossParser, identify_language, training_texts


def made_up_languages(letters, words=300):
    """Two languages made up for the test that share their letters, but not their words."""
    rng = random.Random(5)
    return {lang: ["".join(rng.choices(letters, k=rng.choice((2, 3)))) for _ in range(words)] for lang in ("xa", "xb")}


def texts(languages, n, seed):
    rng = random.Random(seed)
    return [(lang, "".join(rng.choices(words, k=60))) for lang, words in languages.items() for _ in range(n)]


def test_scripts_with_thousands_of_letters(spark):
    languages = made_up_languages([chr(0x4E00 + 7 * i) for i in range(2500)])
    labelled = spark.createDataFrame(texts(languages, 80, 1), "lang string, text string")
    unseen = spark.createDataFrame(texts(languages, 30, 2), "lang string, text string")
    assert all(r.lang == r.lang_pred for r in identify_language(unseen, labelled).collect())


def test_each_letter_is_spelled_apart():
    letters = "".join(chr(c) for c in range(0x110000) if chr(c).isalpha() and chr(c) == chr(c).lower())[::97]
    parser = CrossParser({"xa": "abc" * 50 + letters})
    spelled = {tuple(parser.encode(c)[0].tolist()) for c in letters}
    assert len(spelled) == len(set(letters)) and max(map(max, spelled)) < parser.size
    assert parser.encode("Aé-- Щ")[0].tolist() == parser.encode("aé щ")[0].tolist()


def test_short_texts_fill_the_sample(spark):
    labelled = spark.createDataFrame([(f"word{i:05d}", "xa") for i in range(5000)], "text string, lang string")
    assert 30_000 <= len(training_texts(labelled)["xa"].replace("\n", "")) < 30_010


def test_repeats_ties_long_texts_and_clashing_columns(spark):
    labelled = spark.createDataFrame([("same text", "xb"), ("same text", "xa"), ("other", None), (None, "xa")], "text string, lang string")
    rows = [(1, "same text", "old", 5), (1, "same text", "old", 5), (None, "same " * 500_000, None, None), (2, None, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang_pred string, score int")
    got = identify_language(docs, labelled)
    assert got.columns == ["doc_id", "lang_pred", "score"]
    assert sorted((r.doc_id or 0, r.lang_pred, r.score) for r in got.collect()) == [(0, "xa", 0.0), (1, "xa", 0.0), (1, "xa", 0.0), (2, "und", 0.0)]
    assert identify_language(docs.limit(0), labelled).collect() == []
    assert {r.lang_pred for r in identify_language(docs, labelled.limit(0)).collect()} == {"und"}
