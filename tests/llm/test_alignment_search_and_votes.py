"""Token alignment, lexical search and neighbour votes against plain Python, odd rows included."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from linework.llm import labelled, lexical_search, text_neighbours, token_alignment

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}
#: Made-up texts: null, empty, signs only, special token strings, other scripts, a character that pieces can't keep, a very long word.
ODD_TEXTS = [None, "", " ", "...", "<|endoftext|> <s> </s>", "Ünïcode straße", "日本語 текст", "a▁b", "a\0b\r\n\tc", "x" * 30_000, "the the the", "the the the", "Don't stop 123"]


def sentences(n: int, seed: int) -> list[str]:
    r = random.Random(seed)
    vocabulary = ["the", "of", "river", "stone", "Blue", "bridge", "x1", "été", "night", "and", "under", "walks"]
    return [" ".join(r.choices(vocabulary, weights=range(12, 0, -1), k=r.randint(1, 30))) for _ in range(n)]


@pytest.fixture(scope="module")
def tokenizer_paths():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/{token_alignment.BYTE_LEVEL_FILE}", f"{folder}/{token_alignment.MODEL_FILE}"


# Token alignment

def test_merge_path_pieces_cover_both_arrays_in_equal_parts():
    r = random.Random(4)
    for _ in range(200):
        a, b = (np.array(sorted(r.sample(range(60), r.randint(0, 40)))) for _ in range(2))
        cuts = token_alignment.merge_path(a, b, 7)
        assert cuts[-1] == (len(a), len(b)) and cuts == sorted(cuts)
        for (i, j), (i_end, j_end) in zip(cuts, cuts[1:]):
            assert i_end - i + j_end - j <= 8
            before, after = [*a[:i_end], *b[:j_end]], [*a[i_end:], *b[j_end:]]
            assert not before or not after or max(before) < min(after)


def test_alignment_is_the_same_for_every_piece_size():
    r = random.Random(5)
    a, b = (np.array(sorted({*r.sample(range(1, 500), 200), 500})) for _ in range(2))
    whole = token_alignment.align_ends(a, b)
    pairs = {(i, j) for i, j in zip(whole.left.tolist(), whole.right.tolist())}
    starts = [np.concatenate(([0], x[:-1])) for x in (a, b)]
    assert pairs == {(i, j) for i in range(len(a)) for j in range(len(b)) if starts[0][i] < b[j] and starts[1][j] < a[i]}
    for step in (1, 2, 3, 17, 100):
        cut = token_alignment.align_ends(a, b, step)
        assert {(i, j) for i, j in zip(cut.left.tolist(), cut.right.tolist())} == pairs and len(cut.left) == len(pairs)
        assert cut.last_left.tolist() == whole.last_left.tolist() and cut.last_right.tolist() == whole.last_right.tolist()


def plain_alignment(texts, paths):
    """Groups and links of every text, from the byte ranges of all tokens."""
    import tokenizers
    from sentencepiece import SentencePieceProcessor

    a = tokenizers.Tokenizer.from_file(paths[0])
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=paths[1])
    shown = token_alignment.tokenizers(*paths)[0].vocabulary
    for text in texts:
        wanted = (" " + (text or "")).encode()
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [shown.text(np.array([i])).tobytes() for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or b"".join(bytes_a) != wanted or b"".join(bytes_b) != wanted:
            yield 0, 0, [], []
            continue
        ends_a, ends_b = np.cumsum([len(x) for x in bytes_a]).tolist(), np.cumsum([len(x) for x in bytes_b]).tolist()
        groups, i, j = [], 0, 0
        for end in sorted({*ends_a} & {*ends_b}):
            i_end, j_end = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(",".join(map(str, ids_a[i:i_end])) + "|" + ",".join(map(str, ids_b[j:j_end])))
            i, j = i_end, j_end
        links, i, j = [], 0, 0
        while i < len(ids_a):
            links.append((ids_a[i], ids_b[j]))
            at = ends_a[i], ends_b[j]
            i, j = i + (at[0] <= at[1]), j + (at[1] <= at[0])
        yield len(ids_a), len(ids_b), groups, links


def test_alignment_and_support_equal_plain_python(spark, tokenizer_paths):
    texts = ODD_TEXTS + sentences(60, 1)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "row long, text string, pairs string").repartition(5)
    size = len(token_alignment.tokenizers(*tokenizer_paths)[1].vocabulary.size)
    aligned = token_alignment.align_tokens(docs, *tokenizer_paths, keep=("row",))
    wanted = list(plain_alignment(texts, tokenizer_paths))
    count = Counter(pair for *_, links in wanted for pair in set(links))
    most = Counter()
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    for frequent in (1 << 20, 20, 0):
        got = {r["row"]: r for r in token_alignment.with_support(aligned, size, frequent).collect()}
        assert len(got) == len(texts)
        for i, (n_a, n_b, groups, links) in enumerate(wanted):
            row = got[i]
            assert (row["n_a"], row["n_b"], row["n_groups"], row["n_links"]) == (n_a, n_b, len(groups), len(links))
            assert row["groups"] == ";".join(groups)
            assert row["count_sum"] == sum(count[p] for p in links) and row["n_best"] == sum(count[p] == most[p[0]] for p in links)
    digests = token_alignment.align_tokens(docs, *tokenizer_paths, keep=("row",), digest=True).collect()
    assert {r["row"]: r["groups"] for r in digests} == {
        i: sha256(";".join(w[2]).encode()).hexdigest() if w[2] else "" for i, w in enumerate(wanted)}


def test_alignment_of_an_empty_table(spark, tokenizer_paths):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.with_support(token_alignment.align_tokens(empty, *tokenizer_paths), 32_000).count() == 0


# Lexical search

def plain_search(docs, queries, best):
    counts = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    n, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    held = Counter(w for _, c in counts for w in c)
    for q, text in queries:
        terms, scores = set(TERM.findall((text or "").translate(LOWER))), []
        for i, c in counts:
            m = 50 + 50 * sum(c.values()) * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in terms if c[w])
            if score > 0:
                scores.append((-score, i))
        yield from ((q, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:best], start=1))


@pytest.mark.parametrize("best", [1, 5, 50])
def test_search_equals_scoring_every_document(spark, best):
    texts = ODD_TEXTS + sentences(300, 2) + ["blue river"] * 40
    docs = list(enumerate(texts))
    # The last query has more words than fit one machine word of mask bits.
    long_query = " ".join(f"w{i}" for i in range(90)) + " the river x1 night"
    queries = [(1, "The river, under a STONE bridge"), (2, None), (3, "..."), (4, "été blue"), (5, long_query), (6, "unseen")]
    frame = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int").repartition(6)
    got = lexical_search.search_documents(frame, spark.createDataFrame(queries, "item_id int, text string"), best=best)
    assert sorted(map(tuple, got.collect())) == sorted(plain_search(docs, queries, best))


def test_search_in_blocks_of_queries_and_with_text_ids(spark):
    docs = [(f"d{i:03}", t) for i, t in enumerate(sentences(80, 3))]
    queries = [(f"q{i}", t) for i, t in enumerate(sentences(9, 4))]
    got = lexical_search.search_documents(spark.createDataFrame(docs, "doc_id string, text string"),
                                          spark.createDataFrame(queries, "item_id string, text string"), best=7, block_bytes=200)
    assert sorted(map(tuple, got.collect())) == sorted(plain_search(docs, queries, 7))


def test_search_without_documents_or_queries(spark):
    empty_docs, empty_queries = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    docs, queries = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.search_documents(empty_docs, queries).count() == 0
    assert lexical_search.search_documents(docs, empty_queries).count() == 0


# Neighbour votes

def test_votes_equal_a_plain_search_for_neighbours():
    r = np.random.default_rng(1)
    vectors = r.normal(size=(40, 6)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = r.integers(0, 2, 40).astype(float)
    model = text_neighbours.NeighbourModel(np.ones(text_neighbours.TERMS, np.float32),
                                           r.normal(size=(text_neighbours.TERMS, 6)).astype(np.float32), vectors, labels, 5)
    shares = r.random((20, text_neighbours.TERMS)).astype(np.float32)
    for row, score in zip(model.place(shares), model.score(shares)):
        near = sorted(((float(row @ v), y) for v, y in zip(vectors, labels)), reverse=True)[:5]
        assert score == pytest.approx(sum(max(s, 0) * y for s, y in near) / sum(max(s, 0) for s, _ in near), abs=1e-5)


def test_votes_held_out_accuracy(spark, data_root):
    got = text_neighbours.document_quality_votes(spark, str(data_root / "sf0.1"))
    labels = spark.read.parquet(str(data_root / "sf0.1" / "labels.parquet"))
    rows = got.where("held_out").join(labels, "doc_id").groupBy("quality", "predicted").count().collect()
    right = Counter()
    for row in rows:
        right[row["quality"], row["quality"] == row["predicted"]] += row["count"]
    for quality in (0, 1):
        assert right[quality, True] >= 0.98 * (right[quality, True] + right[quality, False]) > 0


def test_votes_on_odd_rows_and_without_labels(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, k0 string")
    labels = spark.createDataFrame([(3, 1), (10, 0), (10, 1), (11, 1), (4, None), (None, 1)], "doc_id long, quality int")
    sample = labelled.labelled_sample(docs, labels, "quality", 100)
    assert sorted((r["text"], r["label"]) for r in sample.collect()) == [("...", 1), ("the the the", 1), ("the the the", 1)]
    weights = text_neighbours.term_weights(docs)
    model = text_neighbours.fit_neighbours(sample, weights)
    scores = text_neighbours.score_by_neighbours(docs, model, keep=("doc_id", "k0")).collect()
    assert len(scores) == len(ODD_TEXTS) and all(0 <= r["score"] <= 1 for r in scores)
    nothing = text_neighbours.fit_neighbours(sample.limit(0), weights)
    assert {r["score"] for r in text_neighbours.score_by_neighbours(docs, nothing).collect()} == {0.0}
    assert text_neighbours.score_by_neighbours(docs.where(F.lit(False)), model).count() == 0
