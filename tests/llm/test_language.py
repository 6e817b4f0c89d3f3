"""Language prediction: code lengths against a plain version, held-out accuracy and odd rows, on invented texts."""

import random
from collections import defaultdict
from math import log2

import pytest

from encore.llm.language import EDGE, ORDER, UNKNOWN_BITS, fit_languages, predict_languages

COLUMNS = "doc_id long, lang string, text string, score string"
SYLLABLES = {"aa": ["ka", "to", "mi", "ra"], "bb": ["ich", "ung", "der", "ka"], "cc": ["ç", "é", "ou", "to"]}


def invented(lang, seed, words=30):
    draw = random.Random(f"{lang}{seed}")
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, lang, invented(lang, i), "") for lang in SYLLABLES for i in range(20)]
    return fit_languages(spark.createDataFrame([*rows, (99, None, "none", ""), (98, "aa", None, "")], COLUMNS))


def plain_bits(texts, word):
    """Bits of a word by context counts in dictionaries."""
    counts = defaultdict(lambda: defaultdict(int))
    for text in texts:
        for w in text.lower().split():
            data = EDGE + w.encode() + EDGE
            for i in range(1, len(data)):
                for k in range(min(i, ORDER) + 1):
                    counts[data[i - k:i]][data[i]] += 1
    data, bits = EDGE + word.encode() + EDGE, 0.0
    for i in range(1, len(data)):
        for k in range(min(i, ORDER), -1, -1):
            met = counts[data[i - k:i]]
            total = sum(met.values()) + len(met)
            if data[i] in met:
                bits += log2(total / met[data[i]])
                break
            bits += log2(total / len(met)) if met else 0
        else:
            bits += UNKNOWN_BITS
    return bits


def test_code_lengths_equal_a_plain_version(model):
    words = ["kato", "derung", "xyz", "é", "kakakakaka"]
    got = model.code_lengths(words)
    for column, lang in enumerate(model.languages):
        texts = [invented(lang, i) for i in range(20)]
        assert got[:, column] == pytest.approx([plain_bits(texts, w) for w in words])


def test_unseen_texts_get_their_language(spark, model):
    rows = [(i, lang, invented(lang, i, 8).upper(), "") for lang in SYLLABLES for i in range(100, 140)]
    found = predict_languages(spark.createDataFrame(rows, COLUMNS), model).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(rows) and all(0 < r.score <= 1 for r in found)


def test_odd_texts_and_tables(spark, model):
    texts = [None, "", "42 !? _", "ka", "ka " * 20000, "k" * 5000, "ka", "日本"]
    df = spark.createDataFrame([(i, None, t, "clash") for i, t in enumerate(texts)], COLUMNS)
    found = [r.lang_pred for r in predict_languages(df, model).orderBy("doc_id").collect()]
    assert found[:3] == ["und"] * 3 and "und" not in found[3:] and found[3] == found[6]
    assert predict_languages(df.limit(0), model).count() == 0
    assert {r.lang_pred for r in predict_languages(df, fit_languages(df)).collect()} == {"und"}
    silent = fit_languages(spark.createDataFrame([(1, "aa", None, "")], COLUMNS))
    assert predict_languages(df, silent).where("lang_pred = 'aa'").count() == 5
