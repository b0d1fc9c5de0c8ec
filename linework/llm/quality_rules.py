"""Document quality rules kept as a ledger of bits.

Every rule is evaluated once per document. The ledger stores what was measured
and one bit per failed rule. A policy is a named, versioned set of rules; it is
applied to the ledger by masking bits, so policies can be compared or replaced
without reading the texts again. Ablations (what each rule of a policy removes,
and what it alone removes) are counted from the bits as well.

All steps are built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.sources.tables import read_table

SPACE_CHARACTERS = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: Rules in the order of their bits: name and the condition under which a document fails.
RULES = (
    ("few_words", "n_words < 20"),
    ("repeated_windows", "100 * n_repeat_words > 30 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "2 * n_dup_lines > n_lines"),
    ("short_words", "word_chars < 2 * n_words"),
    ("long_words", "word_chars > 15 * n_words"),
)
#: Versioned policies: the rules that remove a document.
POLICIES = {
    "base-1": ("few_words", "repeated_windows"),
    "web-1": ("few_words", "repeated_windows", "symbols", "repeated_lines", "short_words", "long_words"),
}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def repeated_window_words(words: Column, width: int = WINDOW) -> Column:
    """How many words lie in a run of ``width`` words that occurs twice or more in the array."""

    def covered(windows: Column) -> Column:
        """Words under windows whose hash has an equal neighbour in sorted order."""
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = _let(ordered, lambda o: F.filter(o, lambda x, i: (
            F.coalesce(F.get(o, i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(o, i + 1)["h"] == x["h"], F.lit(False)))))
        places = F.sort_array(F.transform(again, lambda x: x["i"]))
        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-width).alias("last"))
        return F.aggregate(places, start, lambda s, i: F.struct(
            (s["n"] + F.least(F.lit(width), i - s["last"])).alias("n"), i.alias("last")), lambda s: s["n"])

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    windows = _let(hashed, lambda h: F.when(F.size(h) >= width, F.transform(
        F.sequence(F.lit(0), F.size(h) - width), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(width)]))).otherwise(F.array().cast("array<bigint>")))
    return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(F.lit(0).cast("long")))


def evaluate_rules(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ledger: the ``keep`` columns, the measurements, and ``failed_rules``, one bit per failed rule.

    Words are runs of characters outside ASCII white space. A null or empty
    text has no words and no lines. Two windows of words count as equal when
    their 64-bit hashes are.
    """
    plain = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(plain, "\n", -1), lambda x: F.length(_without(x, SPACE_CHARACTERS)) > 0)
    measured = docs.select(
        *keep,
        _let(F.regexp_extract_all(plain, F.lit(f"({WORD})"), F.lit(1)),
             lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_window_words(w).alias("repeat"))).alias("_w"),
        F.length(_without(plain, SPACE_CHARACTERS)).cast("long").alias("word_chars"),
        (F.length(plain) - F.length(_without(plain, SYMBOLS))).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), F.size(F.array_distinct(x)).cast("long").alias("distinct"))).alias("_l"),
    ).select(
        *keep, F.col("_w.n").alias("n_words"), "word_chars", "n_symbols",
        (F.col("_l.n") - F.col("_l.distinct")).alias("n_dup_lines"), F.col("_w.repeat").alias("n_repeat_words"), F.col("_l.n").alias("n_lines"),
    )
    bits = [F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, (_, condition) in enumerate(RULES)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed_rules", failed)


def rule_mask(rules: Iterable[str]) -> int:
    """The bits of the named rules."""
    names = [name for name, _ in RULES]
    return sum(1 << names.index(rule) for rule in set(rules))


def passes(policy: str, failed: str = "failed_rules") -> Column:
    """Whether a ledger row passes every rule of ``policy``."""
    return F.col(failed).bitwiseAND(F.lit(rule_mask(POLICIES[policy]))) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of ``policy``: documents it fails, and those that only it fails (kept if the rule were dropped)."""
    mask = rule_mask(POLICIES[policy])
    patterns = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(rule_mask([name])).cast("long").alias("bit")) for name in POLICIES[policy]])
    return patterns.select("bits", "n", F.inline(rules)).groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("failed_alone"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and the current policy's verdict for every document."""
    ledger = evaluate_rules(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base-1")).alias("base_failed"), passes("web-1").alias("kept"), "n_lines", "failed_rules")
