"""Benchmark items inside documents against a brute-force search."""

from __future__ import annotations

import random

from linework.llm import decontamination


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_search(docs, items):
    for i, text in docs:
        words = (text or "").lower().split()
        for j, item in items:
            own = shingles(item)
            k = len(next(iter(own), ()))
            held = {tuple(words[a:a + k]) for a in range(len(words) - k + 1)}
            if own and len(own & held) / len(own) >= 0.8:
                yield i, j, round(len(own & held) / len(own), 9)


def test_found_items_equal_brute_force(spark):
    r = random.Random(11)
    items = [(i, " ".join(f"w{r.randrange(400)}" for _ in range(r.choice([1, 2, 3, 4, 5, 6, 20, 60, 200])))) for i in range(80)]
    items += [(80, None), (81, ""), (82, items[7][1])]
    docs = []
    for i in range(120):
        words = [f"v{r.randrange(400)}" for _ in range(r.choice([0, 3, 50, 3000]))]
        for _, item in r.sample(items[:80], 3):
            own = item.split()
            # Whole, cut short, or in several parts with other text between.
            cuts = sorted(r.sample(range(len(own) + 1), min(len(own), r.choice([0, 0, 1, 3]))))
            for part in [own[a:b] for a, b in zip([0, *cuts], [*cuts, len(own) - r.choice([0, 0, 3])])]:
                at = r.randint(0, len(words))
                words[at:at] = part
        docs.append((i, " ".join(words).upper()))
    docs += [(120, None), (121, "")]
    want = sorted(plain_search(docs, items))
    assert len(want) > 100
    for block_bytes in (1 << 20, 2_000):
        found = decontamination.find_items(spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string"),
                                           block_bytes=block_bytes)
        assert sorted((x["doc_id"], x["item_id"], round(x["containment"], 9)) for x in found.collect()) == want
