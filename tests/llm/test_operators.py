"""Corpus operators on small invented rows: nulls, empty and repeated texts, empty tables and clashing column names."""

import hashlib
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm.byte_bpe import encode_and_decode
from encore.llm.chat import conversation_digests, format_turns
from encore.llm.components import connected_components
from encore.llm.html_text import main_text
from encore.llm.near_duplicates import near_duplicate_classes, without_near_duplicates
from encore.llm.packing import best_fit, pack_best_fit, token_pieces
from encore.llm.quality import binomial_tail, judge_documents, measure_texts
from encore.llm.queries import END_OF_DOCUMENT, SPLIT_PATTERN, tokenizer_file
from encore.llm.sharding import shard_by_size
from encore.llm.token_counts import count_tokens
from encore.llm.top_products import first_thresholds, paired_blocks, top_products, usable_vectors
from encore.llm.toxicity import fit_toxicity, score_toxicity

TEXTS = [None, "", " ", "a", "It's  an\n\n odd\ttext, née 42!  ", "word " * 3000, "x" * 5000, "same text", "same text", "end.\n"]


@pytest.fixture(scope="module")
def documents(spark):
    # Columns that clash with names that the operators add.
    rows = [(i, t, "kept", 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, extra string, score int")


def test_shards_are_balanced_and_gapless_with_a_hot_key(spark):
    df = spark.range(3000).select(F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("key"),
                                  (F.col("id") % 50 + 1).alias("size"), F.lit("x").alias("shard"))
    rows = shard_by_size(df, "key", "size", 7).collect()
    sizes, slots = Counter(), {}
    for r in rows:
        sizes[r.shard] += r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == 3000 and max(sizes.values()) - min(sizes.values()) <= 100
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_by_size(df.limit(0), "key", "size").count() == 0


def test_best_fit_takes_the_fullest_bin():
    assert [sorted(b) for b in best_fit(np.array([6, 5, 4, 3, 2]), 10)] == [[0, 2], [1, 3, 4]]


def test_pieces_are_whole_and_sequences_have_no_gaps(spark, documents):
    from tokenizers import Tokenizer

    file = tokenizer_file("word_bpe_49k.json")
    packed = pack_best_fit(token_pieces(documents, "text", file, END_OF_DOCUMENT, 512), capacity=512).collect()
    tokenizer, sequences = Tokenizer.from_str(file), {}
    for doc_id, text in enumerate(TEXTS):
        pieces = sorted((r for r in packed if r.doc_id == doc_id), key=lambda r: r.piece)
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [END_OF_DOCUMENT]
        assert b"".join(bytes(p.ids) for p in pieces) == np.array(ids, "<u4").tobytes()
        assert all(p.length == 512 for p in pieces[:-1])
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512


def test_sequences_stay_few_if_the_table_is_ordered_by_length(spark):
    pieces = spark.createDataFrame([(2500 if i < 2000 else 1500,) for i in range(4000)], "length int")
    for block in (100_000, 300):
        packed = pack_best_fit(pieces, block=block).select("sequence_id", "length").collect()
        assert len(packed) == 4000 and len({r.sequence_id for r in packed}) < 1.1 * 2000


def test_packing_ends_where_nothing_fits_together_and_on_empty_tables(spark, documents):
    pieces = spark.createDataFrame([(3000,)] * 500 + [(None,), (9000,)], "length int")
    packed = pack_best_fit(pieces, block=100).collect()
    assert len(packed) == 502 and len({r.sequence_id for r in packed}) == 501
    assert pack_best_fit(pieces.limit(0)).count() == 0
    none = token_pieces(documents.limit(0), "text", tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT)
    assert pack_best_fit(none).count() == 0


def test_turns_come_back_from_text_with_template_marks(spark):
    # Made-up turns that hold the template's own marks, plain and escaped.
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "[\\INST] <\\\\/s> </s"), (1, 2, "tool [AS] ", "[ROLE]"),
             (2, None, None, None), (None, 0, "assistant", "né")]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in conversation_digests(format_turns(df)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got[1].turns_sha256 == digest("".join(f"{role}\n{text}\n" for _, _, role, text in turns[:3]))
    assert (got[1].loss_chars, got[1].loss_sha256) == (len(turns[1][3]), digest(turns[1][3]))
    assert got[2].turns_sha256 == digest("\n\n") and got[None].loss_chars == 2
    assert conversation_digests(format_turns(df.limit(0))).count() == 0


def test_measures_of_odd_texts(documents):
    got = {r.doc_id: r for r in measure_texts(documents).collect()}
    assert [got[i].n_words for i in (0, 1, 2, 3, 5)] == [0, 0, 0, 1, 3000]
    assert got[5].n_repeat_words == 3000 and got[4].n_repeat_words == 0


def test_binomial_tail_is_exact(spark):
    row = spark.range(1).select(binomial_tail(F.lit(50).cast("long"), F.lit(2).cast("long"), 0.1)).first()
    assert row[0] == pytest.approx(sum(c * 0.1**i * 0.9 ** (50 - i) for i, c in enumerate((1, 50, 1225))), rel=1e-12)


def test_cutoffs_reject_symbols_and_keep_good_texts(spark):
    text = lambda i, mark: " ".join(f"w{i}x{j}{mark}" for j in range(60))
    rows = [(i, text(i, "###" if i % 5 == 0 else ""), "en") for i in range(1500)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = df.select("doc_id", (F.col("doc_id") % 5 != 0).cast("int").alias("quality"))
    assert judge_documents(df, labels).where(F.col("kept") == (F.col("doc_id") % 5 == 0)).count() == 0
    assert judge_documents(df, labels.limit(0)).where("not kept").count() == 0


def test_bytes_and_ids_equal_the_library(spark, documents):
    import tiktoken

    from encore.llm.byte_bpe import read_ranks

    file = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(read_ranks(file))}, special_tokens={})
    for r in encode_and_decode(documents, "text", file, SPLIT_PATTERN).collect():
        assert bytes(r.ids) == np.array(library.encode_ordinary(TEXTS[r.doc_id] or ""), "<u4").tobytes()
        assert bytes(r.decoded) == (TEXTS[r.doc_id] or "").encode()
    counts = count_tokens(documents, ["extra", "text"], file, SPLIT_PATTERN).groupBy("doc_id").agg(F.sum("n_tokens").alias("n")).collect()
    assert {r.doc_id: r.n for r in counts} == {i: len(library.encode_ordinary(f"kept\n{t or ''}")) for i, t in enumerate(TEXTS)}


def test_main_text_leaves_out_what_stands_beside_it():
    # A made-up page.
    page = """<html><head><title>t</title></head><body><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies</div>
    <article><h1>On &amp; on</h1><p>It was the <b>best</b>\n of times and it was the worst of times for all of them in the town.<p>Short.
    <div class=comments><p>It is the first comment and it was written by a reader of the page for fun.</div></article><footer>&copy;</footer>"""
    assert main_text(page) == "On & on\nIt was the best of times and it was the worst of times for all of them in the town.\nShort."
    assert main_text("") == ""


def test_near_copies_share_a_class(spark):
    words = [f"w{i}" for i in range(200)]
    copy = " ".join([*words[:100], "other", *words[101:]])
    rows = [(5, " ".join(words)), (3, copy), (9, " ".join(words)), (4, " ".join(f"v{i}" for i in range(200))), (1, None), (2, ""), (7, "a b"), (8, "A  b")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(df).collect()}
    assert got == {5: 3, 3: 3, 9: 3, 4: 4, 1: 1, 2: 2, 7: 7, 8: 7}
    assert sorted(r.doc_id for r in without_near_duplicates(df).collect()) == [1, 2, 3, 4, 7]


def test_unclosed_elements_do_not_swallow_the_page():
    prose = "This is the text of the page, and it is long enough to be read as the main part of it by all of the rules."
    head = "<html><head><meta charset=utf-8><title>Name</title><script>if (a < b) '<p>'</script>"
    for page in (f"{head}<body><article><p>{prose}</article>", f"{head}<article><p>{prose}</article>",
                 f"{head}</head><body><article><button>More<p>{prose}</p><button>Less</button></article>",
                 f"{head}</head><body><article><svg><p>{prose}</article>"):
        assert prose in main_text(page) and "Name" not in main_text(page)
    assert main_text(f"<body><article><script>{prose}") == main_text(f"<body><article><!-- {prose}") == ""


def test_containers_of_the_whole_page_do_not_hide_it():
    # Made-up layouts.
    prose = "This is the text of the page, and it is long enough to be read as the main part of it by all of the rules."
    aside = "<div class=sidebar><p>This is what stands beside it, and it is of no use to the reader of the page.</div>"
    comments = "<div id=comments><article><p>I was the first to read it and it was worth the time that it took.</article></div>"
    for page in (f'<div class="content has-sidebar"><article><p>{prose}</article>{aside}</div>', f'<div class="post comments-open"><p>{prose}</p>{comments}</div>',
                 f'<form id=aspnetForm action="/"><div><p>{prose}</div>{aside}</form>', f'<div id="search-results-page"><main><p>{prose}</main></div>{aside}',
                 f'<div class="search"><main><p>{prose}</main>{comments}</div>',
                 f'<article><p>{prose}</article><form><p>It is the form in which you write to us if you want to.</form>{comments}'):
        assert main_text(f"<html><body>{page}</body></html>") == prose


@pytest.mark.parametrize("tag", ["svg", "object", "template", "head", "form", "button"])
def test_many_unclosed_tags_take_no_more_than_their_length(tag):
    prose = "This is the text of the page, and it is long enough to be read as the main part of it by all of the rules."
    start = time.process_time()
    assert main_text(f"<body><article><p>{prose}</article>{f'<{tag}>' * 40_000}") == prose
    assert time.process_time() - start < 1


def test_pages_in_other_languages_keep_their_text():
    # Made-up pages in Polish and Chinese.
    polish = "Wczoraj wieczorem mieszkańcy miasteczka spotkali się przy rynku, żeby wspólnie obejrzeć nową wystawę fotografii."
    chinese = "昨天晚上,小镇的居民聚集在广场上,一起观看新的摄影展览。" * 4
    for text in (polish, chinese):
        page = f"<body><div><a href=/>{text}</a></div><div><p>{text}</p></div></body>"
        assert main_text(page) == text


def test_every_close_pair_of_a_large_template_family_is_found(spark):
    # Invented pages: all share 304 words, which alone do not make them similar enough; 2i and 2i + 1 share 22 more.
    words = lambda name, n: " ".join(f"{name}x{j}" for j in range(n))
    pages = [(i, f"{words('all', 304)} {words(f'pair{i // 2}', 22)} {words(f'own{i}', 28)}") for i in range(600)]
    found = near_duplicate_classes(spark.createDataFrame(pages, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i // 2 * 2 for i in range(600)}


def test_components_of_chains_stars_and_repeated_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] * 2 + [(201, 200), (None, 3), (3, None)]
    df = spark.createDataFrame(links, "a long, b long")
    rows = connected_components(df, "a", "b").collect()
    want = {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)} | {200: 200, 201: 200}
    assert len(rows) == len(want) and {r.id: r.component for r in rows} == want
    assert connected_components(df.limit(0), "a", "b").count() == 0


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-9, 9, (300, 8)) * rng.integers(1, 20, (300, 1))
    vectors[10:40] = vectors[10]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(900, None), (901, [None] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_products(df, df.where("vec_id % 10 = 0")).collect()}
    for q in range(0, 300, 10):
        scores = vectors @ vectors[q]
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:5]
        assert [got[q, n + 1] for n in range(5)] == [(i, scores[i]) for i in best]


def test_short_vectors_are_not_copied_to_queries_that_they_cannot_serve(spark):
    rng = np.random.default_rng(3)
    vectors = np.rint(rng.normal(size=(2000, 8)) * np.geomspace(2, 4000, 2000)[:, None]).astype(int)
    # Ids repeat, and one vector has another dimension.
    rows = [(i % 1900, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(5000, [1.0, 2.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    candidates = usable_vectors(df, "vec_id", "embedding")
    asked = first_thresholds(candidates.where("id % 100 = 0 and size(v) = 8"), candidates, 5)
    left, right = paired_blocks(candidates, asked)
    assert 5 <= left.select("id").distinct().count() < 1500 and right.select("id").distinct().count() == asked.select("id").distinct().count()
    got = {}
    for r in top_products(df, df.where("vec_id = 100 or vec_id = 1800")).collect():
        got.setdefault(r.query_id, []).append(r.score)
    scores = vectors @ vectors[1800]
    assert got[1800] == sorted((int(s) for i, s in enumerate(scores) if i % 1900 != 1800), reverse=True)[:5]


def test_toxicity_of_unseen_documents(spark):
    # Invented words; "vile" and "foul" stand for insults.
    rng = np.random.default_rng(2)
    def text(toxic):
        words = [f"w{x}" for x in rng.zipf(1.3, 80) % 5000]
        return " ".join([*words[:40], *["vile", "foul"] * toxic, *words[40:]])
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(1200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(df.select("doc_id", "text"), df.where("doc_id < 900").select("doc_id", "toxic"))
    wrong = score_toxicity(df.where("doc_id >= 900"), model).where((F.col("score") >= 0.3) != (F.col("toxic") == 1)).count()
    assert wrong <= 3
