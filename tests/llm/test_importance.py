"""Resampling towards a target, against a plain version on invented texts."""

import hashlib
import math
import re
import zlib
from collections import Counter

from encore.llm.importance import crc32s, features_of, resample_towards

COLUMNS = "doc_id long, text string, rank string, weight int"
TEXTS = [None, "", " .,", "The CAT sat", "née 42 Ünder_score", "cat dog " * 30, "cat dog " * 30, "x" * 3000, "a b c d " * 2000]
TEXTS += [f"word{i} cat {'tree ' * (15 + i)}" for i in range(12)]


def plain_result(texts, target, percent, longest, buckets, least):
    def features(text):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    found = [features(t) for t in texts]
    s, t = (Counter(b for _, f in rows for b in f) for rows in (found, [features(x) for x in target]))
    gains = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    rows = []
    for i, (words, f) in enumerate(found):
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[b] for b in f)
        rows.append([i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((r for r, (words, _) in zip(rows, found) if words >= least), key=lambda r: (-r[3], r[0]))
    for place, row in enumerate(able[:percent * len(able) // 100]):
        row[4] = place + 1
    return rows


def test_checksums_equal_those_of_zlib():
    features = [bytes((i * j) % 256 for j in range(i % 37)) for i in range(500)]
    assert crc32s(features).tolist() == [zlib.crc32(f) for f in features]
    assert features_of("a b c", 2)[1] == [b"a", b"b", b"c", b"a b", b"b c"]


def test_weights_scores_and_ranks_equal_a_plain_version(spark):
    documents = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(TEXTS)], COLUMNS)
    target = spark.createDataFrame([("cat tree",), (None,), ("Dog! cat",)], "text string")
    for longest in (1, 2):
        got = resample_towards(documents, target, 40, longest=longest, buckets=500, least_words=3).orderBy("doc_id")
        assert [list(r) for r in got.collect()] == plain_result(TEXTS, ["cat tree", None, "Dog! cat"], 40, longest, 500, 3)


def test_empty_tables_and_null_ids(spark):
    documents = spark.createDataFrame([(None, "one two", "", 1), (1, "one two", "", 1), (1, "one two", "", 1)], COLUMNS)
    target = documents.select("text")
    assert resample_towards(documents.limit(0), target).count() == 0
    rows = resample_towards(documents, target.limit(0), percent=100, least_words=1).collect()
    assert sorted(r["rank"] for r in rows) == [1, 2, 3]
