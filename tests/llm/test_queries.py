"""The operators as they run over whole tables, and the corpus pipeline, on small invented tables and on empty ones."""

import random

import numpy as np
import pytest

import corpus_pipeline
from encore.llm import queries

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
COLUMNS = {
    "balanced_shards": "doc_id size text_crc32 law shard slot grown_shard",
    "packed_sequences": "doc_id piece start length ids_crc32 sequence_id offset",
    "document_quality": "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept",
    "byte_round_trip": "doc_id n_tokens ids_sha256 decoded_sha256",
    "page_texts": "page_id url text n_chars",
    "near_duplicates": "doc_id class_id",
    "nearest_vectors": "query_id rank vec_id score",
    "toxicity_scores": "doc_id held_out score predicted",
    "benchmark_like_documents": "doc_id n_features weight score rank",
    "document_languages": "doc_id held_out lang_pred score",
    "vector_codes": "vec_id code error label_error codebooks_sha256",
}
SOURCES = {"page_texts": "pages", "nearest_vectors": "embeddings", "vector_codes": "embeddings"}


def invented_tables():
    draw = random.Random(4)
    words = [a + b for a in ("ka", "to", "mi", "ra", "el", "su") for b in ("n", "r", "lo", "ti", "s")]
    texts = [" ".join(draw.choices(words, k=draw.randint(60, 200))) for _ in range(60)]
    texts[50:54] = [texts[0], texts[0] + " end", None, ""]
    documents = [(i, t, None if i % 7 == 0 else "en", "s", 0) for i, t in enumerate(texts)]
    vectors = [(i, [draw.random() for _ in range(8)], i % 3) for i in range(120)] + [(200, None, 1), (201, [None] * 8, 1)]
    return {"documents": documents, "labels": [(i, 1, int(i % 9 == 0)) for i in range(40)], "benchmark": [(1, texts[3]), (2, None)],
            "pages": [(1, "u", "<p>short</p>"), (2, None, None)], "embeddings": vectors}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    made = {}
    for name, tables in (("small", invented_tables()), ("empty", {})):
        made[name] = str(tmp_path_factory.mktemp(name))
        for table, schema in SCHEMAS.items():
            spark.createDataFrame(tables.get(table, []), schema).coalesce(1).write.parquet(f"{made[name]}/{table}.parquet")
    return made


@pytest.mark.parametrize("name", COLUMNS)
def test_rows_and_columns(spark, folders, name):
    query = getattr(queries, name)
    found = query(spark, folders["small"])
    assert found.columns == COLUMNS[name].split()
    key = found.columns[0]
    source = spark.read.parquet(f"{folders['small']}/{SOURCES.get(name, 'documents')}.parquet")
    expected = {r[0] for r in source.collect()}
    if name == "nearest_vectors":
        expected = {0, 50, 100}
    elif name == "vector_codes":
        expected -= {200, 201}
    assert {r[key] for r in found.collect()} == expected
    nothing = query(spark, folders["empty"])
    assert nothing.columns == found.columns and nothing.count() == 0


def test_nearest_vectors_equal_all_products(spark, folders):
    rows = [r for r in spark.read.parquet(f"{folders['small']}/embeddings.parquet").collect() if r.vec_id < 200]
    x = np.floor(np.array([r.embedding for r in rows], "f4").astype("f8") * 256).astype(int)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in queries.nearest_vectors(spark, folders["small"]).collect()}
    for query in (0, 50, 100):
        best = sorted(((-int(x[query] @ x[i]), i) for i in range(120) if i != query))[:5]
        assert [got[query, k + 1] for k in range(5)] == [(i, -score) for score, i in best]


def test_pipeline_keeps_one_copy_and_cuts_nothing(spark, folders):
    packed = corpus_pipeline.run(spark, folders["small"]).collect()
    ids = {r.doc_id for r in packed}
    assert len(ids & {0, 50, 51}) <= 1 and ids.isdisjoint({52, 53}) and len(ids) > 20
    assert corpus_pipeline.run(spark, folders["empty"]).count() == 0
