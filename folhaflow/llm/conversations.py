"""Chat formatting: every chosen path of a reply tree becomes one training text.

The template writes a turn as ``<turn ROLE>TEXT</turn>`` and a line break.
Inside roles and texts the control characters are escaped, so no text can
close its own turn or open another, and the escape can be undone exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folhaflow.llm.common import table
from folhaflow.session import checkpoint_dir

END = "</turn>\n"


def escape(text: Column) -> Column:
    r"""Replace ``\`` by ``\b``, ``<`` by ``\l`` and ``>`` by ``\g``."""
    for char, code in (("\\", "\\b"), ("<", "\\l"), (">", "\\g")):
        text = F.replace(text, F.lit(char), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    """Undo :func:`escape`; a backslash only ever starts one of its three codes."""
    for char, code in ((">", "\\g"), ("<", "\\l"), ("\\", "\\b")):
        text = F.replace(text, F.lit(code), F.lit(char))
    return text


def reply_paths(messages: DataFrame) -> DataFrame:
    """Root-to-leaf paths of reply trees: ``(conv_id, leaf, node, depth, path_score)``.

    ``messages`` has ``conv_id``, ``node`` (unique in its conversation),
    ``parent`` (null or unknown: a root) and ``score``.  Every leaf climbs to
    its root by self-joins whose reach doubles, so a chain of n replies takes
    log2(n) joins.  ``depth`` counts down to 0 at the leaf; ``path_score`` is
    the mean score of the path (null scores count as 0).  Messages on a cycle
    reach no root and give no path.
    """
    checkpoint_dir(messages.sparkSession)
    nodes = messages.select("conv_id", "node", "parent", F.coalesce("score", F.lit(0.0)).alias("score"))
    known = nodes.select("conv_id", F.col("node").alias("parent"), F.lit(True).alias("known"))
    nodes = (nodes.join(known, ["conv_id", "parent"], "left")
             .withColumn("parent", F.when(F.col("known"), F.col("parent"))).drop("known").checkpoint())
    parents = nodes.filter("parent is not null")
    leaves = nodes.join(parents.select("conv_id", F.col("parent").alias("node")), ["conv_id", "node"], "left_anti")
    paths = leaves.select("conv_id", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("depth"))
    up = parents.select("conv_id", "node", F.col("parent").alias("above"))
    longest = nodes.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 1
    reach = 1
    while reach < longest:
        higher = paths.join(up, ["conv_id", "node"]).select(
            "conv_id", "leaf", F.col("above").alias("node"), (F.col("depth") + reach).alias("depth"))
        paths = paths.union(higher).checkpoint()
        step = up.select("conv_id", F.col("node").alias("above"), F.col("above").alias("top"))
        up = up.join(step, ["conv_id", "above"]).select("conv_id", "node", F.col("top").alias("above")).checkpoint()
        reach *= 2
    scored = paths.join(nodes, ["conv_id", "node"])
    whole = scored.groupBy("conv_id", "leaf").agg(
        F.avg("score").alias("path_score"), F.max(F.col("parent").isNull()).alias("rooted"))
    return (paths.join(whole.filter("rooted"), ["conv_id", "leaf"])
            .select("conv_id", "leaf", "node", "depth", "path_score"))


def format_conversations(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """One formatted text per chosen path of each conversation.

    ``messages`` has ``conv_id, node, parent, score, role, text``.  Returns
    ``conv_id``, ``branch`` (1 for the best mean score, ties to the smaller
    leaf), ``formatted`` and ``loss`` (the spans, as ``start`` from 1 and
    ``length`` in characters, that an assistant wrote).  ``branches`` limits
    the paths of a conversation (default: all).  A null role or text is empty.
    """
    text = escape(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit("<turn "), escape(F.coalesce("role", F.lit(""))), F.lit(">"))
    turns = messages.select("conv_id", "node", F.col("role").eqNullSafe("assistant").alias("own"),
                            head.alias("head"), text.alias("body"))
    paths = reply_paths(messages)
    if branches is not None:
        best = Window.partitionBy("conv_id").orderBy(F.desc("path_score"), "leaf")
        chosen = (paths.filter("depth = 0").withColumn("n", F.row_number().over(best))
                  .filter(F.col("n") <= branches).select("conv_id", "leaf"))
        paths = paths.join(chosen, ["conv_id", "leaf"], "left_semi")
    size = F.length("head") + F.length("body") + len(END)
    before = Window.partitionBy("conv_id", "leaf").orderBy(F.desc("depth"))
    placed = paths.join(turns, ["conv_id", "node"]).withColumn("start", F.sum(size).over(before) - size + 1)
    texts = placed.groupBy("conv_id", "leaf").agg(
        F.first("path_score").alias("path_score"),
        F.sort_array(F.collect_list(F.struct(
            "start", F.concat("head", "body", F.lit(END)).alias("turn"), "own",
            (F.col("start") + F.length("head")).alias("from"), F.length("body").alias("length")))).alias("turns"))
    rank = Window.partitionBy("conv_id").orderBy(F.desc("path_score"), "leaf")
    return texts.select(
        "conv_id", F.row_number().over(rank).alias("branch"),
        F.concat_ws("", F.col("turns.turn")).alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["own"]),
                    lambda t: F.struct(t["from"].cast("int").alias("start"), t["length"].alias("length"))).alias("loss"))


def parse_turns(formatted: Column) -> Column:
    """Read a formatted text back into its turns: an array of ``(role, text)``."""
    turns = F.filter(F.split(formatted, END), lambda part: part != "")
    inner = lambda part: F.substring(part, F.lit(len("<turn ") + 1), F.length(part))
    return F.transform(turns, lambda part: F.struct(
        unescape(F.split_part(inner(part), F.lit(">"), F.lit(1))).alias("role"),
        unescape(F.split_part(inner(part), F.lit(">"), F.lit(2))).alias("text")))


def loss_text(formatted: Column, loss: Column) -> Column:
    """The unescaped text under the loss spans, in order."""
    return F.concat_ws("", F.transform(loss, lambda s: unescape(F.substring(formatted, s["start"], s["length"]))))


def linear_messages(conversations: DataFrame) -> DataFrame:
    """Reply trees of plain conversations, each row answering the one before it.

    Rows are ordered by turn (null first), ties by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = conversations.select("conv_id", "turn", "role", "text").withColumn("node", F.row_number().over(order))
    return numbered.select("conv_id", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"),
                           F.lit(0.0).alias("score"), "role", "text")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format plain conversations and describe each one as read back from its formatted text."""
    messages = linear_messages(conversations)
    made = format_conversations(messages).withColumn("turns", parse_turns(F.col("formatted")))
    loss = loss_text(F.col("formatted"), F.col("loss"))
    lines = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return made.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), digest(lines).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), digest(loss).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "formatted")


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Formatted text and digests of every conversation of the data folder."""
    return conversation_digests(table(spark, data_dir, "conversations"))
