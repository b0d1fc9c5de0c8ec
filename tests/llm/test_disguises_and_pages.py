"""Decoding of disguised words and of page blocks against trying every path, and texts that must stay as they are."""

from __future__ import annotations

import itertools
import random
import time

import numpy as np
import pytest

from linework.llm import main_text, toxicity

#: Made-up mild insults and plain words, to count letters from.
TEXT = "you silly goose and you foolish moron will fall off the small hill while the tall moose looks on "


@pytest.fixture(scope="module")
def characters(spark):
    return toxicity.CharacterModel.fit(spark.createDataFrame([(TEXT * 3,), (None,), ("",), ("Масса людей",)], "text string"))


def readings(seen, model):
    """Cost and text of every reading."""
    out = []
    seen = seen.lower()
    stack = [(0, "", 0.0)]
    while stack:
        i, text, cost = stack.pop()
        before = "  " + text
        if i == len(seen):
            out.append((cost + model.cost(before[-2], before[-1], " "), text))
            continue
        c = seen[i]
        for x, price in [(c, 0.0)] if c.isalpha() else [(x, 2.0) for x in toxicity.LOOKALIKES.get(c, "")]:
            stack.append((i + 1, text + x, cost + price + model.cost(before[-2], before[-1], x)))
        if not c.isalpha():
            inner = c in toxicity.LOOKALIKES and (c.isdigit() or any(x.isalpha() for x in seen[i + 1:]))
            stack.append((i + 1, text, cost + (16.0 if inner else 1.0)))
        elif i and seen[i - 1] == c and text.endswith(c):
            stack.append((i + 1, text, cost + (1.0 if c * 3 in seen[max(i - 2, 0):i + 2] else 6.0)))
    return out


def test_viterbi_finds_the_cheapest_reading(characters):
    r = random.Random(12)
    for seen in ["m0r0n", "s1lly", "m.o.r.o.n", "f@ll", "mmooron", "g00se!", "5illy", "hillll"] + ["".join(r.choices("lo0m1.s@", k=6)) for _ in range(40)]:
        found = toxicity.restore(seen, characters)
        every = readings(seen, characters)
        assert min(cost for cost, text in every if text.strip() == found) == pytest.approx(min(cost for cost, _ in every))


def test_doubled_letters_are_read_as_by_viterbi(characters):
    for word in ["moroon", "silly", "fallll", "goosse", "smaall", "llookks", "hill", "mmoorroonn"]:
        assert toxicity.undouble(word, characters) == toxicity.restore(word, characters)


def test_words_in_other_scripts_and_long_disguises(characters):
    plain = toxicity._Plain(characters)
    assert toxicity.restored_words("масса ελλάδα Аллея", plain) == ["масса", "ελλάδα", "аллея"]
    long = ".".join("m0ron" * 12)
    assert toxicity.restored_words(long, plain) == ["moron" * 12]
    started = time.monotonic()
    toxicity.restored_words("m0ron." * 20_000, plain)
    assert time.monotonic() - started < 30


# Page blocks

def test_article_labels_equal_trying_every_labelling():
    r = np.random.default_rng(5)
    for _ in range(60):
        blocks = [main_text.Block(f"text {i}", (f"f{r.integers(0, 4)}", f"g{r.integers(0, 4)}"), 0.0) for i in range(r.integers(0, 8))]
        weights = {f: float(w) for f, w in zip(["bias", *(f"{k}{i}" for k in "fg" for i in range(4))], r.normal(size=9))}
        field = main_text.BlockField(weights, r.normal(size=(2, 2)))
        scores = [sum(weights.get(f, 0.0) for f in own) for own in main_text.features(blocks)]

        def worth(labels):
            return sum(s for s, x in zip(scores, labels) if x) + sum(field.steps[a, b] for a, b in zip(labels, labels[1:]))

        best = max(itertools.product([0, 1], repeat=len(blocks)), key=worth)
        assert [int(x) for x in field.article(blocks)] == list(best)


def test_text_in_formulas_objects_and_noscript_stays():
    page = "<p>a <math><mi>x</mi></math> b</p><object>c</object><noscript><p>d</p></noscript><svg><text>e</text></svg><script>no</script><style>no</style>"
    assert " ".join(b.text for b in main_text.leaf_blocks(page)).split() == ["a", "x", "b", "c", "d", "e"]


@pytest.mark.parametrize("piece", ["<div class='x' ", '<a href="x ', "<p ", "<!-- ", "<script>", "< "])
def test_a_megabyte_of_unclosed_tags_takes_seconds(piece):
    started = time.monotonic()
    main_text.leaf_blocks(piece * (1_000_000 // len(piece)))
    assert time.monotonic() - started < 10


def test_only_words_that_start_like_a_known_stem_are_looked_up(characters):
    class Counted(dict):
        asked = 0

        def get(self, *args):
            self.asked += 1
            return super().get(*args)

    # Made-up log odds: a whole word, a short one and a stem.
    odds = {"moron ": 3.0, "a ": 1.0, "sil": 2.0}
    pick = random.Random(5)
    words = ["moron", "m0r0n", "morons", "a", "as", "silly", "s1lly", "sill", "si", *["".join(pick.choices("amorsil", k=pick.randint(1, 9))) for _ in range(300)]]
    scored, plain = toxicity._Odds(odds, characters), toxicity._Plain(characters)
    for word in words:
        assert scored[word] == max([odds.get(s, toxicity.UNKNOWN) for w in plain[word] for s in toxicity.stems(w)], default=toxicity.UNKNOWN)
    scored = toxicity._Odds(Counted(odds), characters)
    assert scored.strongest("the tall hill looks small") == toxicity.UNKNOWN
    assert scored.odds.asked == 0
