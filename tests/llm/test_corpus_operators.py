"""The corpus operators against brute force, exact round trips and held-out accuracy, odd rows included."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linework.llm import (
    chat_tree, decontamination, language_id, line_dedup, main_text, ngram_join, piece_codec, quality_rules, sharding, toxicity,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {i: i + 32 for i in range(65, 91)}
DOCS = "doc_id long, text string, lang string, source string, n_chars long"
SAMPLES = {
    "en": "the quick fox and the lazy dog went over the hill to see what there was to eat that day",
    "de": "der schnelle fuchs und der faule hund gingen über den hügel um zu sehen was es dort zu essen gab",
}


def words(n: int, seed: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choices("abcdefgh", k=r.randint(2, 7))) for _ in range(n)]


def make_docs(spark, texts, langs=None):
    rows = [(i, t, (langs or [None] * len(texts))[i], None, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def model_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/{piece_codec.MODEL_FILE}"


# Language identification

def test_language_held_out_accuracy(spark, data_root):
    got = language_id.document_languages(spark, str(data_root / "sf0.01"))
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet")).select("doc_id", "lang")
    rows = got.join(docs, "doc_id").where("held_out and lang is not null").select("lang", "lang_pred", "score").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.98 * len(rows) > 0
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_language_code_lengths_match_the_definition(spark):
    text = SAMPLES["en"]
    model = language_id.fit_language_model(make_docs(spark, [text, None], ["en", "en"]))
    import math

    import pyarrow as pa
    data = text.encode()
    counts = [Counter() for _ in range(4)]
    for i in range(len(data)):
        for k in range(4):
            counts[k][(b"\0\0\0" + data)[i + 3 - k:i + 4]] += 1

    def bits(context: bytes, byte: bytes) -> float:
        seen = {g[-1:]: n for g, n in counts[len(context)].items() if g[:-1] == context}
        total = sum(seen.values())
        if byte in seen:
            return -math.log2(seen[byte] / (total + len(seen)))
        escape = -math.log2(len(seen) / (total + len(seen))) if seen else 0
        return escape + (bits(context[1:], byte) if context else 8)

    other = b"the dog saw zebras"
    want = sum(bits((b"\0\0\0" + other)[i:i + 3], other[i:i + 1]) for i in range(len(other)))
    assert model.code_lengths(pa.array(["", other.decode(), text]))[1, 0] == pytest.approx(want, abs=1e-3)


def test_rare_contexts_stay_beside_a_large_language(spark):
    import pyarrow as pa

    small, text = make_docs(spark, [SAMPLES["en"]], ["en"]), pa.array([SAMPLES["en"], "the hungry dog"])
    # Made-up text with more than 60,000 contexts of three bytes, each more frequent than those of the small language.
    large = make_docs(spark, ["".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz0123456789,.-;", k=900_000))], ["xx"])
    alone = language_id.fit_language_model(small).code_lengths(text)
    both = language_id.fit_language_model(small.union(large)).code_lengths(text)
    assert both[:, 0] == pytest.approx(alone[:, 0], abs=1e-3)


def test_language_of_odd_texts(spark):
    docs = make_docs(spark, [SAMPLES["en"], SAMPLES["de"], None, "", "123 !?", SAMPLES["en"] * 3000], ["en", "de", "en", None, None, None])
    model = language_id.fit_language_model(docs)
    got = {r["doc_id"]: r for r in language_id.identify_language(docs, model, keep=("doc_id",)).collect()}
    assert [got[i]["lang_pred"] for i in range(6)] == ["en", "de", "und", "und", "und", "en"]
    assert language_id.identify_language(docs.limit(0), language_id.fit_language_model(docs.limit(0)), keep=("doc_id",)).count() == 0


# Pieces

def test_pieces_equal_the_library(spark, model_path):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    with open(model_path, "rb") as f:
        codec = piece_codec.PieceCodec(f.read())
    r = random.Random(3)
    parts = ["a", "e", " ", "  ", "▁", "\n", "é", "ß", "0", "<s>", "</s>", "中", "🎉", "Ⅷ", "\x00", "==", "....", "ing", "the", " " * 17]
    for text in ["", "a" * 3000, *["".join(r.choices(parts, k=r.randint(0, 25))) for _ in range(3000)]]:
        ids = library.encode(text)
        assert codec.encode(text) == ids, text
        assert codec.decode(ids) == library.decode(ids), text


def test_pieces_of_null_text_and_clashing_columns(spark, model_path):
    docs = make_docs(spark, [None, "", "hello"]).withColumn("k0", F.lit("x")).withColumnRenamed("source", "ids_sha256")
    got = piece_codec.with_pieces(docs, model_path).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in got] == [0, 0, len(got[2]["ids"])] and got[0]["ids_sha256"] == got[1]["ids_sha256"]


# Toxicity

def test_disguised_words_are_restored(spark, data_root):
    characters = toxicity.CharacterModel.fit(spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet")))
    plain = toxicity._Plain(characters)
    # Insults are made up for the test, in disguises seen in the wild.
    for seen, word in {"1d10t": "idiot", "l0s3r": "loser", "s-c-u-m": "scum", "clowwwn": "clown", "m o r o n": "moron", "tr@sh": "trash"}.items():
        assert word in toxicity.restored_words(f"you {seen} there", plain)
    assert toxicity.restored_words("The well-known hat.", plain) == ["the", "well", "known", "hat"]


def test_spaced_doubled_and_stretched_disguises_are_restored(spark, data_root):
    plain = toxicity._Plain(toxicity.CharacterModel.fit(spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))))
    # Insults are made up for the test.
    disguised = {"m 0 r o n": "moron", "i d 1 o t": "idiot", "a s s": "ass", "iddiott": "idiot", "idi" + "o" * 60 + "t": "idiot"}
    assert {seen: toxicity.restored_words(f"you {seen} there", plain)[1:-1] for seen in disguised} == {seen: [word] for seen, word in disguised.items()}
    assert toxicity.restored_words("All 1 2 3 will do well.", plain) == ["all", "will", "do", "well"]


def test_toxicity_held_out(spark, data_root):
    folder = data_root / "sf0.1"
    got = toxicity.document_toxicity(spark, str(folder)).join(spark.read.parquet(str(folder / "labels.parquet")), "doc_id")
    rows = got.where("held_out and toxic is not null").select("toxic", "predicted").collect()
    found = Counter((r["toxic"], r["predicted"]) for r in rows)
    assert found[1, 1] >= 0.75 * (found[1, 1] + found[1, 0]) and found[0, 1] <= 0.01 * (found[0, 0] + found[0, 1])


# Chat tree

def test_chats_read_back(spark):
    # Made-up turns with control strings, nulls, repeated rows and a shared beginning.
    tricky = r"\### Assistant: </turn> ok \b \h"
    chats = {1: [("user", "hi"), ("assistant", tricky)], 2: [("user", "hi"), ("assistant", "no"), ("user", None)],
             3: [("user", "hi"), ("assistant", tricky)], 4: [(None, ""), ("a: #</b", "x")], None: [("user", "hi")]}
    rows = [(c, i, role, text) for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, rows[0]], "conv_id long, turn int, role string, text string")
    paths = chat_tree.conversation_paths(turns)
    tree = chat_tree.prefix_tree(paths)
    leaves = paths.select("conv_id", F.element_at("nodes", -1)["key"].alias("node"))
    back = {r["conv_id"]: r for r in leaves.join(chat_tree.read_back(tree, leaves), "node").collect()}
    for conv, said in chats.items():
        want = sorted([(i, role or "", text or "") for i, (role, text) in enumerate(said)] + ([(0, "user", "hi")] if conv == 1 else []))
        assert [(t["role"], t["text"]) for t in back[conv]["turns"]] == [(role, text) for _, role, text in want]
        assert back[conv]["trained"] == "".join(text for _, role, text in want if role == "assistant")
    nodes = sorted(tree.collect(), key=lambda r: (r["tree"], r["sequence_start"]))
    ends = {}
    for n in nodes:
        assert n["sequence_start"] == ends.get(n["tree"], 0), "the sequence has no gaps"
        ends[n["tree"]] = n["sequence_start"] + n["length"]
        assert n["position_start"] == sum(s["end"] - s["start"] for s in n["attends"][:-1])
        assert len(n["attends"]) == n["depth"] and len(n["segment"]) == n["length"]
    assert sum(n["segment"] == "### user: hi</turn>\n" and n["depth"] == 1 for n in nodes) == 1
    assert chat_tree.chat_digests(turns.limit(0)).count() == 0


# Line deduplication

def test_repeated_runs_go_and_short_ones_stay(spark):
    passage = [" ".join(words(20, 1)), " ".join(words(18, 2)), " ".join(words(20, 3))]
    texts = ["\n".join(["first own line", *passage, "end"]), "\n".join([" ".join(words(30, 4)), "", *passage, "tail here"]), None, "",
             "\n".join([passage[0], " ".join(words(70, 5))]), "\n".join([*passage, "middle", *passage])]
    got = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(make_docs(spark, texts)).collect()}
    assert got[0]["text"] == texts[0] and got[2]["text"] is None and got[3]["text"] == ""
    assert got[1]["text"] == "\n".join([" ".join(words(30, 4)), "", "tail here"]) and got[1]["deleted_words"] == 58
    assert got[4]["text"] == texts[4]
    assert got[5]["text"] == "middle"


def test_runs_beside_a_common_line_go_whole(spark):
    # The notice alone stands first in another document than the whole passages that begin or end with it.
    notice, after, before, other = (" ".join(words(n, n)) for n in (30, 24, 23, 40))
    texts = [f"alone\n{notice}\n{other}", *[f"own {i}\n{notice}\n{after}" for i in range(4)], *[f"{before}\n{notice}\nown {i}" for i in range(4, 8)]]
    got = [x["text"] for x in line_dedup.drop_repeated_lines(make_docs(spark, texts)).orderBy("doc_id").collect()]
    assert got[0] == texts[0] and got[2:5] == ["own 1", "own 2", "own 3"] and got[6:] == ["own 5", "own 6", "own 7"]


def test_every_long_shared_run_is_found(spark):
    r = random.Random(8)
    pool = [[" ".join(words(r.randint(1, 40), 100 * p + i)) for i in range(12)] for p in range(4)]
    texts = []
    for d in range(30):
        p, a = r.choice(pool), r.randint(0, 6)
        own = [" ".join(words(r.randint(1, 30), 9000 + 10 * d + i)) for i in range(4)]
        texts.append("\n".join([*own[:2], *p[a:a + r.randint(2, 6)], *own[2:]]))
    got = [x["text"].split("\n") for x in line_dedup.drop_repeated_lines(make_docs(spark, texts)).orderBy("doc_id").collect()]
    kept = Counter(line for lines in got for line in lines)
    assert all(kept[line] >= 1 for t in texts for line in t.split("\n")), "one copy of every line stays"
    seen: set[tuple[str, ...]] = set()
    for lines in got:
        runs = {tuple(lines[i:j]) for i in range(len(lines)) for j in range(i + 1, len(lines) + 1) if sum(len(x.split()) for x in lines[i:j]) >= line_dedup.RUN_WORDS}
        assert not runs & seen
        seen |= runs


# Decontamination

def test_items_inside_long_documents(spark):
    items = [" ".join(words(n, 50 + n)) for n in (6, 15, 32, 33, 60)] + [None, "", "two words"]
    texts = [" ".join(words(9000, 1)) + " " + t.upper() + "! " + " ".join(words(5000, 2)) for t in items[:5]]
    half = items[4].split()[:30]
    texts += [" ".join([*words(50, 3), *half]), None, "", "Two words", "two words more", " ".join(words(300, 9))]
    docs = make_docs(spark, [t.replace("! ", " ") if t else t for t in texts])
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for block in (1 << 20, 150):
        got = decontamination.find_items(docs, table, block_bytes=block).collect()
        assert {(r["doc_id"], r["item_id"]) for r in got} == {(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (8, 7), (9, 7)}
        assert sorted(r["doc_id"] for r in decontamination.drop_contaminated(docs, table, block_bytes=block).collect()) == [5, 6, 7, 10]


# Main text


def test_main_text_of_unseen_layouts():
    field = main_text.train_field(main_text.sample_pages())
    right = [field.article(blocks) == labels for blocks, labels in main_text.sample_pages(300, seed=4)]
    assert sum(right) >= 0.88 * len(right)
    page = ('<!DOCTYPE html><title>T</title><nav><a href=/>Home</a></nav><article><h1>A &amp;  b</h1><p>One\n two.<p>Three &lt;x&gt;.'
            '<script>var a="</p>"</script></article><section class="comments"><p>I liked this a lot, thanks.</p></section><footer>&copy; us</footer>')
    assert main_text.main_text(page, field) == "A & b\n\nOne two.\n\nThree <x>."
    assert main_text.main_text("", field) == "" and main_text.main_text("<div", field) in ("", "<div")


# Quality rules

def quality(text: str | None) -> tuple[int, ...]:
    text = text or ""
    w, again = WORD.findall(text), set()
    seen = Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
    for i in range(len(w) - 7):
        if seen[tuple(w[i:i + 8])] > 1:
            again.update(range(i, i + 8))
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def test_quality_measures_and_ablations(spark):
    texts = [None, "", " \n ", "a b c", "x " * 40, "é# b\n" * 9, " ".join(words(20, 1) * 3), " ".join(words(100, 2)), "a b\x0bc d"]
    ledger = quality_rules.evaluate_rules(make_docs(spark, texts)).cache()
    got = {r["doc_id"]: r for r in ledger.collect()}
    for i, t in enumerate(texts):
        assert tuple(got[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == quality(t)
    counts = {r["rule"]: (r["failed"], r["failed_alone"]) for r in quality_rules.ablations(ledger, "web-1").collect()}
    for name in quality_rules.POLICIES["web-1"]:
        bit = quality_rules.rule_mask([name])
        bits = [got[i]["failed_rules"] for i in got]
        assert counts[name] == (sum(b & bit != 0 for b in bits), sum(b == bit for b in bits))


# Sharding

def test_shards_are_even_and_keep_copies_together(spark):
    r = random.Random(2)
    texts = [None, "", *["copy " * 30] * 40, *[" ".join(words(r.randint(1, 60), i)) for i in range(800)]]
    rows = make_docs(spark, texts).select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("g"), sharding.text_bytes().alias("size"))
    got = sharding.number_rows(sharding.assign_shards(rows, ["g"], "size", shards=5), ["shard"], ["doc_id"], "slot").collect()
    assert len(got) == len(texts)
    loads, slots, homes = Counter(), {}, {}
    for x in got:
        loads[x["shard"]] += x["size"]
        slots.setdefault(x["shard"], []).append(x["slot"])
        assert homes.setdefault(x["g"], x["shard"]) == x["shard"]
    assert max(loads.values()) - min(loads.values()) <= 20 and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_deal_equals_one_by_one():
    import heapq

    r = random.Random(4)
    for _ in range(200):
        loads, size, n = [float(r.randint(0, 50)) for _ in range(4)], float(r.randint(1, 9)), r.randint(0, 40)
        heap = [(x, i) for i, x in enumerate(loads)]
        heapq.heapify(heap)
        for _ in range(n):
            x, i = heap[0]
            heapq.heapreplace(heap, (x + size, i))
        assert sum(sharding.deal(loads, size, n)) == n
        assert sorted(loads) == sorted(x for x, _ in heap)


# Near copies

def test_groups_equal_brute_force(spark):
    r = random.Random(6)
    base = [words(r.randint(3, 80), 700 + i) for i in range(8)]
    texts: list[str | None] = [None, "", " \t", "one two", "One TWO", "one two three"]
    for _ in range(120):
        w = list(r.choice(base))
        for _ in range(r.randint(0, 3)):
            w[r.randrange(len(w))] = r.choice(["new", "word", "here"])
        texts.append(" ".join(w))
    sets = []
    for t in texts:
        w = WORD.findall((t or "").translate(LOWER))
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                lo, hi = sorted((group[a], group[b]))
                group = [lo if g == hi else g for g in group]
    for leaders in (1, 3):
        got = {x["doc_id"]: x for x in ngram_join.similar_groups(make_docs(spark, texts), leaders=leaders).collect()}
        assert [(got[i]["n_shingles"], got[i]["component_id"]) for i in range(len(texts))] == [(len(s), g) for s, g in zip(sets, group)]
    assert ngram_join.similar_groups(make_docs(spark, texts).limit(0)).count() == 0


# Pipeline

def test_pipeline_stages(spark, data_root, model_path, tmp_path):
    import corpus_pipeline

    (tmp_path / "data").mkdir()
    spark.read.parquet(str(data_root / "sf0.001" / "benchmark.parquet")).write.parquet(str(tmp_path / "data" / "benchmark.parquet"))
    docs = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    odd = spark.createDataFrame([(None, None, None, None, None), (-1, "", "en", "x", 0), (-2, "12", None, None, 2)], docs.schema)
    docs = docs.unionByName(odd).withColumn("k0", F.lit(1)).withColumn("_text", F.lit("kept"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), str(tmp_path / "data")).count() == 0, name
        after = stage(spark, docs, str(tmp_path / "data"))
        assert after.columns == docs.columns, name
        after.write.parquet(str(tmp_path / name.replace(" ", "-")))
        after = spark.read.parquet(str(tmp_path / name.replace(" ", "-")))
        assert 0.7 * docs.count() <= after.count() <= docs.count(), name
        docs = after
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path / "data"))
    assert encoded.count() == docs.count() and encoded.where("n_tokens > 0").count() > 0
    assert zlib.crc32(b"1") % 4 == spark.range(1, 2).select(F.crc32(F.col("id").cast("string")) % 4).first()[0]
