"""Languages made up from syllables: each is recognised however little of it is known."""

import random

from pyspark.sql import functions as F

from innkeep.llm.language_id import identify_languages, learn_languages

SYLLABLES = {"a": "ka lo mi tur ven sa", "b": "sch ung ber ein kei lo", "c": "ка ло ми тур вен са", "d": "щу ын бер ей кью ло"}


def _text(rng, lang, words):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words))


def test_a_language_known_from_little_text_is_recognised(spark):
    rng = random.Random(4)
    known = {lang: _text(rng, lang, 40 if lang in "bd" else 9000) for lang in SYLLABLES}
    docs = spark.createDataFrame([(i, rng.choice("abcd"), None) for i in range(400)], "doc_id long, truth string, lang string").collect()
    rows = [(r.doc_id, r.truth, _text(rng, r.truth, rng.randint(20, 200))) for r in docs]
    got = identify_languages(spark.createDataFrame(rows, "doc_id long, truth string, text string"), known).collect()
    for lang in SYLLABLES:
        hits = [r.lang_pred == lang for r in got if r.truth == lang]
        assert sum(hits) >= 0.95 * len(hits), lang


def test_whole_texts_are_learned_within_the_bound(spark):
    rows = [("x", "p" * 70), ("x", "q" * 20), ("x", "r" * 500), ("y", "s" * 300), ("y", "t" * 200), ("z", None), (None, "u")]
    known = learn_languages(spark.createDataFrame(rows, "lang string, text string"), F.lit(True), sample_chars=100)
    assert sorted(known["x"].split()) == ["p" * 70, "q" * 20] and known["y"] == "t" * 200 and set(known) == {"x", "y"}
