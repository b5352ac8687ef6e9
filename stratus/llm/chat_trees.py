"""Reply trees to training conversations: paths from root to leaf, ranked and formatted.

Messages point to the message they answer. Self-joins that double their reach
each time enumerate every leaf's path to its root. Branches of a tree are ranked
by the mean score of their messages, and each chosen path becomes one text in
which markers set off the turns, with the spans that count for the loss.

Texts may hold control strings themselves. A backslash after the first
character disarms them, one more if there are some already, so that reading a
conversation back restores every text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.staging import stage

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
# What follows the first character of a control string: <| <s> </s> [INST] [/INST]
_CONTROL = r"(?=\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2")


def leaf_paths(links: DataFrame) -> DataFrame:
    """``(leaf, id, at)``: each message without replies with every message on its path; ``at`` rises from the root to 0.

    ``links`` has ``id`` (unique) and ``up``, the message it answers. A message
    whose parent is NULL or missing is a root. Messages that answer each other in a
    circle have no root and no path.

    The first joins give each message its ancestors 1, 2, 4 ... steps up. With these,
    the found part of all paths doubles in each later join, so that nothing but the paths themselves is written.
    """
    hops = [stage(links.where("up is not null").join(links.select(F.col("id").alias("up")), "up", "left_semi").select("id", "up"), "chat-hops")]
    reaching, before = hops[0].count(), -1
    # Every depth below the deepest one has messages, so an equal count means that only circles are left.
    while reaching and reaching != before:
        above = hops[-1].select(F.col("id").alias("up"), F.col("up").alias("higher"))
        hops.append(stage(hops[-1].join(above, "up").select("id", F.col("higher").alias("up")), "chat-hops"))
        before, reaching = reaching, hops[-1].count()
    replied = hops[0].select(F.col("up").alias("id"))
    leaves = links.select("id").join(replied, "id", "left_anti").join(hops[-1], "id", "left_anti")
    paths = stage(leaves.select(F.col("id").alias("leaf"), "id", F.lit(0).alias("at")), "chat-paths")
    for power in reversed(range(len(hops) - 1)):
        higher = paths.join(hops[power], "id").select("leaf", F.col("up").alias("id"), (F.col("at") - 2 ** power).alias("at"))
        paths = paths.unionByName(stage(higher, "chat-paths"))
    return paths


def format_branches(messages: DataFrame, branches: int = 1, trained_role: str = "assistant") -> DataFrame:
    """The best ``branches`` paths of each tree as ``formatted`` text with their ``loss_spans``.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``,
    ``text`` and ``score`` (NULL: 0). Of rows with one ``message_id`` the
    smallest counts; rows without are left out. NULL roles and texts count as empty. Spans hold start and length in characters and cover the texts of
    ``trained_role`` alone. Ties in score go to the smaller leaf id. Other
    columns are ignored.
    """
    messages = messages.where("message_id is not null").groupBy("message_id").agg(
        F.min(F.struct("tree_id", "parent_id", "role", "text", "score")).alias("m")).select("message_id", "m.*")
    links = stage(messages.select(F.col("message_id").alias("id"), F.col("parent_id").alias("up")), "chat-links")
    steps = leaf_paths(links)
    rows = stage(steps.join(messages, F.col("id") == F.col("message_id")).select(
        "tree_id", "leaf", "at", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("score", F.lit(0.0)).alias("score")), "chat-turns")
    ranked = rows.groupBy("tree_id", "leaf").agg(F.avg("score").alias("score")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf"))).where(
        F.col("rank") <= branches)
    chosen = rows.drop("tree_id", "score").join(ranked, "leaf")

    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    turns = chosen.withColumns({"head": head, "body": escape(F.col("text"))}).withColumn(
        "piece", F.concat("head", "body", F.lit(END)))
    earlier = Window.partitionBy("leaf").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("piece")).over(earlier), F.lit(0)) + F.length("head")
    span = F.when(F.col("role") == trained_role, F.struct(start.alias("start"), F.length("body").alias("length")))
    ordered = F.sort_array(F.collect_list(F.struct("at", "piece", "span")))
    return turns.withColumn("span", span).groupBy("leaf").agg(
        F.first("tree_id").alias("tree_id"), F.first("rank").alias("rank"), F.first("score").alias("score"),
        ordered.alias("turns")).select(
        "tree_id", "rank", "score", F.array_join("turns.piece", "").alias("formatted"),
        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of role and text, as they were."""
    pieces = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda p: p != "")
    return F.transform(pieces, lambda p: F.struct(
        unescape(F.substring_index(F.substring_index(p, TURN, -1), TEXT, 1)).alias("role"),
        unescape(F.substring_index(p, TEXT, -1)).alias("text")))


def trained_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, as they were."""
    return F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"].cast("int") + 1, s["length"])))
