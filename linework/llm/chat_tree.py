"""Chat formatting that writes turns shared by conversations only once.

Conversations that begin with the same turns share the nodes of a prefix tree.
The trees are written depth first as one sequence each, every node once. Each
node carries where its characters stand in that sequence, the position ids it
would have in the conversation (counted along its own path), and the intervals
of the sequence it may attend to: its ancestors and itself. A trainer that
masks attention this way sees every conversation as if it stood alone.

The template writes a turn as ``### role: text</turn>`` and a line break. Signs
that could form a control string inside a role or text are escaped, and reading
back restores them exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.operators.runs import prefix_sum

TURN_PATTERN = r"(?s)### (.*?): (.*?)</turn>\n"
#: Control signs and their escapes; the backslash comes first when writing and last when reading.
ESCAPES = (("\\", "\\b"), ("#", "\\h"), ("</", "\\c"), (": ", "\\s"))


def escape(text: Column, role: bool = False) -> Column:
    """``text`` without any control string; a role also loses the sign that ends it."""
    for plain, written in ESCAPES if role else ESCAPES[:3]:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    for plain, written in reversed(ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def conversation_paths(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its turns in order: text pieces, node keys and positions along the path.

    Turns go by ``turn``, then role, then text; repeated rows stay. A null role
    or text is empty, a null ``turn`` comes first, and rows without a
    ``conv_id`` form one conversation. A node's key is a digest of its turn and
    the key of the node before it, so equal beginnings have equal keys.
    """
    rows = turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                            F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    listed = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))

    def node(before: Column, turn: Column) -> Column:
        head = F.concat(F.lit("### "), escape(turn["role"], role=True), F.lit(": "))
        last = F.element_at(before, -1)
        body = escape(turn["text"])
        return F.concat(before, F.array(F.struct(
            F.sha2(F.concat_ws("\n", last["key"], F.length(turn["role"]).cast("string"), turn["role"], turn["text"]), 256).alias("key"),
            (last["position"] + last["length"]).alias("position"),
            (F.length(head) + F.length(body) + F.lit(8)).cast("long").alias("length"),
            F.concat(head, body, F.lit("</turn>\n")).alias("segment"),
            F.when(turn["role"] == "assistant", F.length(head)).otherwise(F.lit(None)).cast("long").alias("loss_from"),
            F.length(body).cast("long").alias("loss_length"),
        )))

    start = F.array(F.struct(F.lit("").alias("key"), F.lit(0).cast("long").alias("position"), F.lit(0).cast("long").alias("length"),
                             F.lit("").alias("segment"), F.lit(None).cast("long").alias("loss_from"), F.lit(0).cast("long").alias("loss_length")))
    return listed.select("conv_id", F.slice(F.aggregate("t", start, node), 2, F.size("t")).alias("nodes"))


def prefix_tree(paths: DataFrame) -> DataFrame:
    """Every distinct node once, in depth-first place.

    Columns: ``tree`` (key of the first turn), ``node``, ``depth`` (from 1),
    ``segment`` (formatted text), ``sequence_start`` (its place in the tree's
    sequence), ``length``, ``position_start`` (position id of its first
    character), ``attends`` (intervals ``start``, ``end`` of its ancestors and
    itself, in order), ``loss_from`` and ``loss_length`` (the stretch of the
    segment that is trained on; null for turns not by the assistant).
    """
    # A path of short keys sorts every node behind its parent and before its parent's next child.
    step = F.transform("nodes", lambda n: F.substring(n["key"], 1, 16))
    placed = paths.select(F.posexplode("nodes").alias("i", "n"), F.transform("nodes", lambda n: n["key"]).alias("keys"), step.alias("steps"))
    nodes = placed.select(
        F.col("keys")[0].alias("tree"), F.col("n.key").alias("node"), (F.col("i") + 1).alias("depth"),
        F.array_join(F.slice("steps", 1, F.col("i") + 1), "").alias("place"), F.slice("keys", 1, F.col("i") + 1).alias("keys"),
        "n.segment", "n.length", F.col("n.position").alias("position_start"), "n.loss_from", "n.loss_length",
    ).dropDuplicates(["node"])
    placed = prefix_sum(nodes, "place", "length", "sequence_start", keys=["tree"])
    spans = placed.select(F.col("node").alias("key"), F.struct(
        F.col("position_start").alias("position"), F.col("sequence_start").alias("start"),
        (F.col("sequence_start") + F.col("length")).alias("end")).alias("span"))
    seen = placed.select("node", F.explode("keys").alias("key")).join(spans, "key").groupBy("node").agg(
        F.transform(F.array_sort(F.collect_list("span")), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias("attends"))
    return placed.join(seen, "node").select(
        "tree", "node", "depth", "segment", "sequence_start", "length", "position_start", "attends", "loss_from", "loss_length")


def read_back(tree: DataFrame, leaves: DataFrame) -> DataFrame:
    """For each distinct ``node`` in ``leaves``: its whole conversation, put together from the intervals it attends to.

    Columns: ``node``, ``formatted``, ``turns`` (role and text, unescaped) and
    ``trained`` (unescaped text under the loss mask).
    """
    wanted = tree.join(leaves.select("node").distinct(), "node").select("node", "tree", F.posexplode("attends").alias("i", "span"))
    parts = wanted.select("node", "tree", "i", F.col("span.start").alias("sequence_start")).join(
        tree.select("tree", "sequence_start", "segment", "loss_from", "loss_length"), ["tree", "sequence_start"])
    whole = parts.groupBy("node").agg(F.array_sort(F.collect_list(F.struct("i", "segment", "loss_from", "loss_length"))).alias("p"))
    formatted = F.array_join(F.transform("p", lambda x: x["segment"]), "")
    trained = F.transform(F.filter("p", lambda x: x["loss_from"].isNotNull()),
                          lambda x: unescape(F.substring(x["segment"], (x["loss_from"] + 1).cast("int"), x["loss_length"].cast("int"))))
    texts = whole.select("node", formatted.alias("formatted"), F.array_join(trained, "").alias("trained"))
    turns = F.zip_with(F.regexp_extract_all("formatted", F.lit(TURN_PATTERN), F.lit(1)),
                       F.regexp_extract_all("formatted", F.lit(TURN_PATTERN), F.lit(2)),
                       lambda r, t: F.struct(unescape(r).alias("role"), unescape(t).alias("text")))
    return texts.select("node", "formatted", turns.alias("turns"), "trained")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` as prefix trees, read every conversation back and describe it.

    One row per ``conv_id``: number of turns, digest of roles and texts, length
    and digest of the text trained on, length of the formatted conversation,
    and where its last turn stands in its tree.
    """
    paths = conversation_paths(turns)
    tree = prefix_tree(paths)
    leaves = paths.select("conv_id", F.element_at("nodes", -1)["key"].alias("node"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    digests = read_back(tree, leaves).select(
        "node", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    ).join(tree.select("node", "tree", "sequence_start", "attends"), "node")
    return leaves.join(digests, "node").select(
        "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "tree", "sequence_start", "attends")
