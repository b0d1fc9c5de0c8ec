"""Line removal and near copies against brute force, with long texts, rows without ids and clashing column names."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest

from linework.llm import line_dedup, ngram_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_removal(texts, run_words):
    """Mark every line of every run with enough words that stands at an earlier place, by trying all runs."""
    lines = [[x.strip(" \t\r\x0b\f") for x in t.split("\n")] for t in texts]
    seen, marked = {}, [set() for _ in texts]
    for d, own in enumerate(lines):
        worded = [i for i, x in enumerate(own) if x]
        for a in range(len(worded)):
            for b in range(a, len(worded)):
                run = tuple(own[i] for i in worded[a:b + 1])
                if sum(len(WORD.findall(x)) for x in run) >= run_words:
                    if seen.setdefault(run, (d, worded[a])) != (d, worded[a]):
                        marked[d].update(worded[a:b + 1])
    return ["\n".join(x for i, x in enumerate(t.split("\n")) if i not in marked[d]) for d, t in enumerate(texts)]


def test_removed_lines_equal_trying_all_runs(spark):
    r = random.Random(8)
    pool = ["a b c", "d e", "f", "", "g h i j", "  k  ", "l m"]
    for run_words in (4, 7):
        texts = ["\n".join(r.choices(pool, k=r.randint(1, 14))) for _ in range(40)]
        docs = spark.createDataFrame([(i, t, "a", "b") for i, t in enumerate(texts)], "doc_id long, text string, ranges string, doc string")
        got = {x["doc_id"]: x for x in line_dedup.drop_repeated_lines(docs, run_words=run_words).collect()}
        assert [got[i]["text"] for i in range(len(texts))] == plain_removal(texts, run_words)
        assert all(x["ranges"] == "a" and x["doc"] == "b" for x in got.values())
        assert all(x["deleted_lines"] == texts[i].count("\n") + 1 - (x["text"].count("\n") + 1 if x["text"] or "" in texts[i].split("\n") else 0)
                   for i, x in got.items())


def test_removal_takes_time_in_proportion_to_lines(spark):
    def seconds(lines):
        text = "\n".join(f"line {i} of one long text" for i in range(lines))
        docs = spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string")
        started = time.monotonic()
        assert {x["text"] for x in line_dedup.drop_repeated_lines(docs).collect()} == {text, ""}
        return time.monotonic() - started

    seconds(1_000)
    assert seconds(80_000) < 8 * seconds(20_000) + 5


def shingles(text, k=5):
    found = WORD.findall(text.lower())
    return {tuple(found[i:i + k]) for i in range(max(1, len(found) - k + 1))} if found else set()


def test_large_sets_are_grouped_as_by_brute_force(spark):
    r = random.Random(9)
    base = [[f"w{r.randrange(40_000)}" for _ in range(4_000)] for _ in range(3)]
    texts = []
    for words in base:
        for changes in (0, 20, 80, 200, 900):
            copy = list(words)
            for i in r.sample(range(len(copy)), changes):
                copy[i] = f"x{r.randrange(10**9)}"
            texts.append(" ".join(copy))
    sets = [shingles(t, 4) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                lo, hi = sorted((group[i], group[j]))
                group = [lo if g == hi else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for leaders in (1, 12):
        got = {x["doc_id"]: x for x in ngram_join.similar_groups(docs, leaders=leaders).collect()}
        assert [got[i]["component_id"] for i in range(len(texts))] == group
        assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]


def test_parity_vectors_never_differ_in_more_bits_than_sets_in_members():
    r = np.random.default_rng(2)
    for n, m in [(1, 1), (500, 700), (5_000, 600), (3_000, 9_000)]:
        a = np.unique(r.integers(0, 1 << 60, n))
        b = np.unique(np.concatenate([a[:len(a) // 2], r.integers(0, 1 << 60, m)]))
        x, y = ngram_join.parity_bits(a), ngram_join.parity_bits(b)
        size = min(len(x), len(y))
        differing = int(np.bitwise_count(ngram_join.fold(x, size) ^ ngram_join.fold(y, size)).sum())
        assert 0 < differing <= len(np.setxor1d(a, b))


@pytest.mark.parametrize("kind", ["long", "string"])
def test_one_near_copy_stays_whatever_the_ids(spark, kind):
    words = [f"w{i}" for i in range(60)]
    near = " ".join([*words, "more"])
    rows = [(None, " ".join(words), 1), (None, near, 2), (7, "other text with a few words", 3), (None, "other text with a few words", 4),
            (7, "the same id but another text here", 5), (8, "", 6), (None, None, 7), (7, "other text with a few words", 8)]
    docs = spark.createDataFrame([(None if i is None else str(i), t, k) for i, t, k in rows], "doc_id string, text string, _id int")
    docs = docs.withColumn("doc_id", docs["doc_id"].cast(kind))
    kept = ngram_join.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    got = sorted(x["_id"] for x in kept.collect())
    assert len(got) == 5 and len({1, 2} & set(got)) == 1 and len({3, 8} & set(got)) == 1 and {5, 6, 7} < set(got)
