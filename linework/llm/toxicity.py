"""Toxicity scores for texts whose insults may be written in disguise.

A disguised word is taken for a plain word sent through a noisy channel that
swaps letters for look-alike digits and signs, repeats letters, and puts signs
or spaces between them. Every such word becomes a lattice of the characters it
may stand for, and the Viterbi path through it under a character trigram model,
counted over all documents, restores the word. Words without any trace of the
channel have a single path and stay as they are. The channel writes Latin
letters, so words in other scripts also stay.

Restored texts are scored by their words. Each word, and each of its first
three to eight characters, has a share of toxic texts among the labelled texts
that hold it. Texts are copied a lot, so evidence for toxicity counts once for
each different word that the word follows, while every clean text that holds it
counts against it.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.llm.byte_counts import sequence_counts
from linework.llm.labelled import labelled_sample
from linework.llm.language_id import held_out
from linework.session import scratch_path
from linework.sources.tables import read_table

TOXIC_FROM = 0.7
#: Labelled texts that the word shares are learned from; this bounds the classifier.
MAX_LABELLED = 60_000
MIN_CONTEXTS = 5
#: Log odds of texts without a known word.
UNKNOWN = -1.0
#: Log odds from which a second word counts as further evidence.
CLEAR = 1.8
PRIOR_CONTEXTS = 1.0
REMEMBERED_WORDS = 300_000

#: What a sign or digit may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
_LETTER = r"[^\W\d_]"
_ALIKE = "[" + re.escape("".join(LOOKALIKES)) + "]"
_GAP = r"[.\-_*~'’·]"
#: Letters or look-alikes with spaces between them, at least one a letter; the letters of one word.
_SPACED = re.compile(rf"(?<!\S)(?=(?:{_ALIKE}[ ])*{_LETTER}(?!\S))(?:{_LETTER}|{_ALIKE})(?:[ ](?:{_LETTER}|{_ALIKE})){{2,}}(?!\S)")
#: Traces of the channel in a stretch without spaces: look-alikes next to letters on both sides or in front,
#: single letters with signs between them, letters repeated.
_TOUCHED = re.compile(
    rf"{_LETTER}{_ALIKE}+{_LETTER}|^{_ALIKE}{{1,2}}{_LETTER}|{_LETTER}{_ALIKE}{{1,2}}$"
    rf"|(?:^|{_GAP})(?:{_LETTER}|{_ALIKE})(?:{_GAP}(?:{_LETTER}|{_ALIKE})){{2,}}(?:{_GAP}|$)|({_LETTER})\1\1"
)
_DOUBLED = re.compile(r"(.)\1")
_TRIPLED = re.compile(r"(.)\1\1")
#: The lattice can leave out repeated characters, so three of them say as much as more.
_REPEATED = re.compile(r"(.)\1{3,}")
_WORD = re.compile(rf"{_LETTER}+")
#: Doubled letters up to which all spellings of a word are compared one by one.
_FEW_DOUBLED = 4
_BEYOND_LATIN = re.compile(r"[^\W\d_\x00-\xFF]")
_LETTERS_ONLY = bytes(b if chr(b).isalpha() else ord(" ") for b in range(256))


def _one_byte(text: str) -> bytes:
    """Lower case in one byte per character; everything but Latin letters ends a word."""
    return text.lower().encode("latin-1", "replace").translate(_LETTERS_ONLY)


@dataclass
class CharacterModel:
    """Costs of a character after two others, with fewer characters of context where those are unseen."""

    costs: dict[str, float]
    unseen: float = 14.0

    @classmethod
    def fit(cls, docs: DataFrame, text: str = "text") -> CharacterModel:
        """Count letter triples over all texts. With about 60 Latin letters there are at most a quarter million."""
        rows = sequence_counts(docs, text, 3, _one_byte).select("key", "n").toPandas()
        counts: dict[str, int] = defaultdict(int)
        for key, n in zip(rows["key"].tolist(), rows["n"].tolist()):
            seen = key.to_bytes(3, "big").decode("latin-1").replace("\0", " ")
            for i in range(3):
                counts[seen[i:]] += n
        totals: dict[str, int] = defaultdict(int)
        for seen, n in counts.items():
            totals[seen[:-1] + "\0" * (len(seen) == 1)] += n
        return cls({s: -math.log2(n / totals[s[:-1] + "\0" * (len(s) == 1)]) for s, n in counts.items()})

    def spelling(self, word: str) -> float:
        """Cost of a whole word of letters."""
        whole = f"  {word} "
        found = [self.costs.get(whole[i:i + 3]) for i in range(len(word) + 1)]
        return sum(found) if None not in found else sum(self.cost(*whole[i:i + 3]) for i in range(len(word) + 1))

    def cost(self, a: str, b: str, c: str) -> float:
        found = self.costs.get(a + b + c)
        if found is None:
            found = 3 + self.costs.get(b + c, 3 + self.costs.get(c, self.unseen))
        return found


def undouble(word: str, model: CharacterModel, single: float = 6.0) -> str:
    """The likeliest spelling of a lower-case word without other traces of the channel, whose doubled letters may stand for one."""
    places = [m.end() - 1 for m in _DOUBLED.finditer(word)]
    if len(places) > _FEW_DOUBLED or _TRIPLED.search(word):
        return restore(_REPEATED.sub(r"\1\1\1", word), model, single=single)
    best = model.spelling(word), word
    for dropped in range(1, 1 << len(places)):
        out = [p for i, p in enumerate(places) if dropped >> i & 1]
        shorter = "".join([word[a:b] for a, b in zip([0, *(p + 1 for p in out)], [*out, len(word)])])
        best = min(best, (model.spelling(shorter) + single * len(out), shorter))
    return best[1]


def restore(seen: str, model: CharacterModel, swap: float = 2.0, drop: float = 1.0, lose: float = 16.0, single: float = 6.0) -> str:
    """The likeliest plain word behind ``seen``: Viterbi over the lattice of what each character may stand for.

    ``swap``, ``drop`` and ``lose`` are the channel's costs in bits of a
    look-alike, of a repeated letter or a sign between letters left out, and of
    a look-alike before a letter left out. ``single`` is that of writing a
    doubled letter once, which is dear since plain words have such letters too.
    """
    seen = seen.lower()
    # Each path ends in a link to the one before, so long stretches take time in proportion to their length.
    paths: dict[str, tuple[float, tuple | None]] = {"  ": (0.0, None)}
    last_letter = max((i for i, c in enumerate(seen) if c.isalpha()), default=-1)
    for i, c in enumerate(seen):
        letter = c.isalpha()
        options = [(c, 0.0)] if letter else [(x, swap) for x in LOOKALIKES.get(c, "")]
        reached: dict[str, tuple[float, tuple | None]] = {}

        def step(state: str, cost: float, path: tuple | None) -> None:
            if state not in reached or cost < reached[state][0]:
                reached[state] = cost, path

        for state, (cost, path) in paths.items():
            for x, price in options:
                step(state[1] + x, cost + price + model.cost(state[0], state[1], x), (x, path))
            if not letter:
                # Signs between and after letters were put there; a look-alike before a letter rather is one.
                inner = c in LOOKALIKES and (c.isdigit() or i < last_letter)
                step(state, cost + (lose if inner else drop), path)
            elif i and seen[i - 1] == c and path and path[0] == c:
                step(state, cost + (drop if c * 3 in seen[max(i - 2, 0):i + 2] else single), path)
        paths = reached

    def spelled(path: tuple | None) -> str:
        out = []
        while path:
            out.append(path[0])
            path = path[1]
        return "".join(reversed(out))

    return min((cost + model.cost(state[0], state[1], " "), spelled(path)) for state, (cost, path) in paths.items())[1].strip()


class _Plain(dict):
    """The plain lower-case words of a stretch of text without spaces, remembered."""

    def __init__(self, model: CharacterModel):
        super().__init__()
        self.model = model
        self.words: dict[str, str] = {}

    def _undoubled(self, word: str) -> str:
        found = self.words.get(word)
        if found is None:
            found = self.words[word] = undouble(word, self.model)
        return found

    def __missing__(self, seen: str) -> list[str]:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
            self.words.clear()
        core = seen.strip(".,;:?\"'()[]{}")
        if core.isalpha() and (core.isascii() or not _BEYOND_LATIN.search(core)):
            # Most stretches are plain words and need no further look.
            word = core.lower()
            found = [self._undoubled(word) if _DOUBLED.search(word) else word]
            self[seen] = found
            return found
        core = _REPEATED.sub(r"\1\1\1", core)
        if _BEYOND_LATIN.search(core):
            found = _WORD.findall(core.lower())
        elif _TOUCHED.search(core):
            found = _WORD.findall(restore(core, self.model))
        else:
            found = [self._undoubled(w) if _DOUBLED.search(w) else w for w in _WORD.findall(core.lower())]
        self[seen] = found
        return found


def stretches(text: str) -> list[str]:
    """The text cut at white space, after closing up words written with spaces between their letters."""
    return _SPACED.sub(lambda m: m[0].replace(" ", "."), text).split()


def restored_words(text: str, plain: _Plain) -> list[str]:
    """The lower-case words of a text, disguised ones in their restored form."""
    return list(chain.from_iterable(map(plain.__getitem__, stretches(text))))


def stems(word: str) -> list[str]:
    """The word itself, ended by a space, and its first three to eight characters."""
    return [word + " ", *[word[:n] for n in range(3, min(len(word), 8) + 1)]]


@dataclass
class ToxicityModel:
    characters: CharacterModel
    #: Log odds of a toxic text for each known word or stem.
    odds: dict[str, float]
    slope: float
    offset: float

    def score(self, strongest: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * strongest + self.offset))))


class _Odds(dict):
    """The strongest log odds among the stems of a stretch's plain words."""

    def __init__(self, odds: dict[str, float], characters: CharacterModel):
        super().__init__()
        self.odds, self.plain = odds, _Plain(characters)
        # All stems of a word start like the word itself, and few words start like a known stem.
        self.starts = {s[:3] for s in odds}

    def __missing__(self, seen: str) -> float:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        likely = [w for w in self.plain[seen] if (w + " ")[:3] in self.starts]
        self[seen] = found = max([self.odds.get(s, UNKNOWN) for w in likely for s in stems(w)], default=UNKNOWN)
        return found

    def strongest(self, text: str) -> float:
        """The log odds of the text's strongest word, and what the second one's exceed ``CLEAR`` by."""
        found = sorted([x for x in map(self.__getitem__, set(stretches(text))) if x > UNKNOWN])[-2:]
        return found[-1] + max(0.0, found[0] - CLEAR) * (len(found) == 2) if found else UNKNOWN


def fit_toxicity(labelled: DataFrame, characters: CharacterModel, text: str = "text", label: str = "toxic",
                 max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn word shares, then a logistic curve from a text's strongest word to its label.

    About ``max_labelled`` texts at most, chosen by a hash of the text, are
    used. Rows with a null text or label are ignored. Without both labels the
    model gives every text the share of toxic ones.
    """
    spark = labelled.sparkSession
    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")).where("text is not null and label in (0, 1)")
    # Read several times below, so the join that may lie behind it runs only once.
    folder = scratch_path(spark, "labelled-texts")
    rows.write.parquet(folder)
    rows = spark.read.parquet(folder)
    share = max_labelled / max(rows.count(), 1)
    rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, share)))
    shared = spark.sparkContext.broadcast(characters)

    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        plain = _Plain(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                found = set()
                for t in batch["text"].iloc[at:at + 1000]:
                    words = restored_words(t, plain)
                    for before, word in set(zip(["", *words], words)):
                        mark = crc32(before.encode()) & 0xFFFF
                        found.update([(s, mark) for s in stems(word)])
                yield pd.DataFrame(list(found), columns=["stem", "before"])

    toxic = (
        rows.where("label = 1").select("text").mapInPandas(contexts, "stem string, before int").distinct()
        .groupBy("stem").agg(F.count(F.lit(1)).alias("toxic")).where(F.col("toxic") >= MIN_CONTEXTS)
        .toPandas()
    )
    wanted = spark.sparkContext.broadcast(frozenset(toxic["stem"]))

    def clean_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """How many texts hold each of the stems that toxic texts have."""
        plain, found = _Plain(shared.value), Counter()
        for batch in batches:
            for t in batch["text"]:
                found.update(wanted.value.intersection(chain.from_iterable(map(stems, set(restored_words(t, plain))))))
        yield pd.DataFrame(list(found.items()), columns=["stem", "n"])

    clean = rows.where("label = 0").select("text").mapInPandas(clean_texts, "stem string, n long").groupBy("stem").agg(F.sum("n").alias("clean")).toPandas()
    counted = toxic.merge(clean, on="stem", how="left").fillna({"clean": 0})
    counted = counted[counted["toxic"] > counted["clean"]]
    share = (counted["toxic"] + 0.05 * PRIOR_CONTEXTS) / (counted["toxic"] + counted["clean"] + PRIOR_CONTEXTS)
    odds = dict(zip(counted["stem"], np.log(share / (1 - share)).astype(float)))
    known = spark.sparkContext.broadcast(odds)

    def strongest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = _Odds(known.value, shared.value)
        for batch in batches:
            yield pd.DataFrame({"x": np.round([words.strongest(t) for t in batch["text"]], 2), "label": batch["label"]})

    points = rows.mapInPandas(strongest, "x double, label int").groupBy("x").agg(
        F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("n")).toPandas()
    slope, offset = _fit_curve(points["x"].to_numpy(float), points["toxic"].to_numpy(float), points["n"].to_numpy(float))
    return ToxicityModel(characters, odds, slope, offset)


def _fit_curve(x: np.ndarray, toxic: np.ndarray, n: np.ndarray, steps: int = 100) -> tuple[float, float]:
    """Logistic regression on grouped points by damped Newton steps, with a weak pull towards a slope of one."""
    design = np.stack([x, np.ones(len(x))], axis=1)
    usual, pull = np.array([1.0, 0.0]), np.array([0.02, 0.001])

    def loss(w: np.ndarray) -> float:
        z = design @ w
        return float((n * np.logaddexp(0, z) - toxic * z).sum() + (pull * (w - usual) ** 2).sum() / 2)

    w = usual
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -500, 500)))
        gradient = design.T @ (toxic - n * p) - pull * (w - usual)
        curve = (design * (n * p * (1 - p))[:, None]).T @ design + np.diag(pull)
        move = np.linalg.solve(curve, gradient)
        while loss(w + move) > loss(w) and np.abs(move).max() > 1e-9:
            move = move / 2
        w = w + move
        if np.abs(move).max() <= 1e-9:
            break
    return float(max(w[0], 0.0)), float(w[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
                   score_col: str = "score") -> DataFrame:
    """The ``keep`` columns and each whole text's chance of being toxic; null and empty texts get the lowest score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(*[F.col(c).alias(f"k{i}") for i, c in enumerate(keep)], F.coalesce(F.col(text), F.lit("")).alias("text"))
    kept = [f"k{i}" for i in range(len(keep))]
    schema = ", ".join([*[f"{k} {rows.schema[k].dataType.simpleString()}" for k in kept], "score double"])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        m = shared.value
        words = _Odds(m.odds, m.characters)
        for batch in batches:
            yield batch[kept].assign(score=[m.score(words.strongest(t)) for t in batch["text"]])

    found = rows.mapInPandas(score, schema)
    return found.select(*[F.col(k).alias(c) for k, c in zip(kept, keep)], F.col("score").alias(score_col))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, learning labels only from the two thirds that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out(parts=3, part=1))
    model = fit_toxicity(labelled_sample(docs, labels, "toxic", MAX_LABELLED), CharacterModel.fit(docs), label="label")
    scored = score_toxicity(docs.withColumn("held_out", held_out(parts=3, part=1)), model, keep=("doc_id", "held_out"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
