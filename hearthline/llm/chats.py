"""Reconstruct conversation threads from quoted text in messages that have no reply headers.

Everything here is a built-in Spark expression; no Python runs on the executors.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthline.io.tables import checkpoint_table
from hearthline.llm.quotes import with_passages
from hearthline.llm.rows import with_row_index
from hearthline.llm.text import row_key
from hearthline.operators.lookup import skew_safe_join

TURN_TEMPLATE = "<|%s|>\n%s\n<|end|>"
TURNS_PER_PART = 256


def link_replies(messages: DataFrame) -> DataFrame:
    """Link each message to the message it quotes, and order the resulting conversations.

    ``messages`` has ``message_id``, ``sent_at``, ``role`` and ``text``. A quoted passage is matched
    to the latest earlier message that contains it unquoted. The parent is chosen at the shallowest
    quote depth with a match, so a nested quote can bridge a missing message. Candidates are ranked
    first by passages whose context (the text they replied to) also matches, then by passage length
    and rarity, then by recency.

    Returns one row per message: ``conversation`` (a number), a zero-based ``turn`` ordered by reply
    ``depth`` and then time, ``message_id``, ``parent_id``, ``role`` and the ``text`` without quotes.
    A message with no matched quotes starts a conversation. Timestamp ties are broken by id, and
    nulls sort first. Null text is treated as empty. Rows are deduplicated on id, role and text.

    The messages are read, parsed and checkpointed once. Links are then computed from passage
    hashes and lengths only, and the texts are joined back at the end.
    """
    key = row_key(messages, "role", id_column="message_id").alias("row_key")
    keyed = messages.select(key, "message_id", "sent_at", "role", "text")
    parsed = checkpoint_table(
        with_passages(keyed).withColumn("row", F.monotonically_increasing_id())
    )
    deduplicated = parsed.groupBy("message_id", "row_key.content").agg(
        F.min("row").alias("row"),
        F.min("sent_at").alias("sent_at"),
        F.first("passages").alias("passages"),
    )
    timeline = with_row_index(
        deduplicated, ["sent_at", "message_id", "content"], "place"
    )
    links = checkpoint_table(_select_parents(_join_quote_sources(timeline)))
    threaded = timeline.select("row", "place").join(
        _resolve_roots(links), "place", "left"
    )
    threaded = threaded.select(
        "row",
        "place",
        "parent_id",
        F.coalesce("ancestor", "place").alias("conversation"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
    )
    turns = with_row_index(
        threaded, ["depth", "place"], "turn", within=["conversation"]
    )
    texts = parsed.select("row", "message_id", "role", "text")
    return texts.join(turns, "row").select(
        "conversation", "turn", "depth", "message_id", "parent_id", "role", "text"
    )


def format_chats(
    turns: DataFrame,
    template: str = TURN_TEMPLATE,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the result of :func:`link_replies` with a template that takes a role and a text.

    Returns ``conversation``, ``part``, ``n_turns``, ``message_ids``, ``parent_ids`` and the
    ``chat``. Long conversations are split into multiple parts to bound the row size. A null
    role is rendered as ``unknown``.
    """
    rendered = F.format_string(
        template, F.coalesce("role", F.lit("unknown")), "text"
    ).alias("shown")
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("turn", "message_id", "parent_id", rendered))
    )
    parts = turns.groupBy(
        "conversation", F.floor(F.col("turn") / turns_per_part).alias("part")
    )
    return parts.agg(sorted_turns.alias("turns")).select(
        "conversation",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        F.col("turns.message_id").alias("message_ids"),
        F.col("turns.parent_id").alias("parent_ids"),
        F.concat_ws("\n", "turns.shown").alias("chat"),
    )


def _join_quote_sources(timeline: DataFrame) -> DataFrame:
    """Add each quoted passage's latest earlier source (``author``) and source count (``writers``).

    This as-of join runs within time slices, and one summary row per slice carries the result
    forward. This avoids skew and a many-to-many join on passages that many messages write and
    quote. Using about sqrt(n) slices of sqrt(n) messages balances the work between the two steps.
    """
    messages_per_slice = math.isqrt(timeline.count()) + 1
    passages = timeline.select("place", "message_id", F.inline("passages"))
    context_hash = F.when(F.col("context").isNotNull(), F.xxhash64("hash", "context"))
    keys = F.explode(F.array_compact(F.array("hash", context_hash)))
    occurrences = passages.withColumn("key", keys).select(
        "key",
        F.floor(F.col("place") / messages_per_slice).alias("slice"),
        "place",
        "depth",
        "chars",
        (F.col("key") != F.col("hash")).alias("in_context"),
        F.when(F.col("depth") == 0, F.struct("place", "message_id")).alias("author"),
    )
    passage_keys = ["key", "chars"]
    slice_stats = occurrences.groupBy(*passage_keys, "slice").agg(
        F.max("author").alias("last"), F.count("author").alias("n")
    )
    slice_window = _preceding_window("slice", *passage_keys)
    prior_slice_stats = slice_stats.select(
        *passage_keys,
        "slice",
        F.max("last").over(slice_window).alias("carried"),
        F.sum("n").over(slice_window).alias("n_carried"),
    ).where(F.col("carried").isNotNull())
    message_window = _preceding_window("place", *passage_keys, "slice")
    joined = occurrences.join(
        prior_slice_stats, [*passage_keys, "slice"], "left"
    ).withColumns(
        {
            "author": F.coalesce(F.max("author").over(message_window), "carried"),
            "writers": F.count("author").over(message_window)
            + F.coalesce("n_carried", F.lit(0)),
        }
    )
    return joined.where((F.col("depth") > 0) & F.col("author").isNotNull())


def _preceding_window(order_by: str, *partition_by: str):
    return (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rangeBetween(Window.unboundedPreceding, -1)
    )


def _select_parents(quotes: DataFrame) -> DataFrame:
    """Select each reply's parent, its initial ``ancestor``, by weighted passage matches."""
    weight = F.ceil(F.col("chars").cast("long") * 1000 / F.col("writers"))

    def sum_weights(condition: Column) -> Column:
        return F.sum(F.when(condition, weight).otherwise(0))

    score = F.struct(
        -F.col("depth"),
        sum_weights(F.col("in_context")),
        sum_weights(F.lit(True)),
        "author",
    )
    candidates = quotes.repartition("place").groupBy("place", "depth", "author")
    best = (
        candidates.agg(score.alias("merit"))
        .groupBy("place")
        .agg(F.max("merit").alias("merit"))
    )
    return best.select(
        "place",
        F.col("merit.author.message_id").alias("parent_id"),
        F.col("merit.author.place").alias("ancestor"),
    )


def _resolve_roots(links: DataFrame) -> DataFrame:
    """Resolve each ``ancestor`` to its thread root and compute ``depth`` by pointer doubling.

    Links point back in time, so there are no cycles.
    """
    unresolved = links.withColumns(
        {"depth": F.lit(1).cast("long"), "arrived": F.lit(False)}
    )
    resolved = []
    while not unresolved.isEmpty():
        all_links = reduce(DataFrame.union, resolved, unresolved)
        next_hop = F.struct("ancestor", "depth", "arrived").alias("onward")
        hops = all_links.select(F.col("place").alias("ancestor"), next_hop)
        updated = skew_safe_join(unresolved, hops, "ancestor", "place", "left").select(
            "place",
            "parent_id",
            F.coalesce("onward.ancestor", "ancestor").alias("ancestor"),
            (F.col("depth") + F.coalesce("onward.depth", F.lit(0))).alias("depth"),
            F.coalesce("onward.arrived", F.lit(True)).alias("arrived"),
        )
        updated = checkpoint_table(updated)
        resolved.append(updated.where("arrived"))
        unresolved = updated.where(~F.col("arrived"))
    return reduce(DataFrame.union, resolved, unresolved).drop("arrived")
