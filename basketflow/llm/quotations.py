"""Conversations from messages that quote each other.

Mail and forum archives often lack reliable reply headers, but a reply quotes
what it answers with ">" before each line, and earlier quotes one level deeper.

1. Each text is split into its own words and the quoted words of every level.
2. A message is known by a hash of its own words and of those it answers.  A
   reply holds the same two texts one level deeper, so equal hashes link it to
   its original.  Every quote level is looked up, and the shallowest that has an
   original counts: where the message that was answered is missing, the one before
   it takes its place.  White space and case do not count.
3. Replies that quote only part are linked by single quoted paragraphs.
4. Following the links gives each message its conversation and reply depth.

Every hash stands for one original, the earliest message with that text, so
frequent phrases do not multiply rows.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.llm.staging import staged

_QUOTE = re.compile(r"((?:[ \t]*>)+)[ \t]?")
# "On Monday, A. N. Other wrote:" and its like before a quote.
_INTRODUCTION = re.compile(r"[^\n]{0,200}(?:wrote|writes|schrieb|a écrit|escribió)[ \t]*:[ \t]*")
# Shorter paragraphs say too little to tell their original.
MIN_PARAGRAPH_WORDS = 5

PARTS = "own string, levels array<string>, own_paragraphs array<string>, quoted_paragraphs array<string>"


def _plain(text: str) -> str:
    return " ".join(text.lower().split())


def split_quotes(text: str | None) -> tuple[str, list[str], list[str], list[str]]:
    """The text without quotes; the plain words of each level from 0; the plain
    paragraphs of levels 0 and 1."""
    levels: list[list[str]] = [[]]
    for line in (text or "").split("\n"):
        quote = _QUOTE.match(line)
        depth = quote[1].count(">") if quote else 0
        line = line[quote.end() :] if quote else line
        # A jump over levels counts as one.
        depth = min(depth, len(levels))
        if depth == len(levels):
            levels.append([])
            while levels[depth - 1] and not levels[depth - 1][-1].strip():
                levels[depth - 1].pop()
            if levels[depth - 1] and _INTRODUCTION.fullmatch(levels[depth - 1][-1]):
                levels[depth - 1].pop()
        levels[depth].append(line)
    texts = ["\n".join(lines).strip() for lines in levels]
    paragraphs = [[p for p in map(_plain, re.split(r"\n\s*\n", t)) if p.count(" ") >= MIN_PARAGRAPH_WORDS - 1] for t in texts[:2]]
    return texts[0], [_plain(t) for t in texts], paragraphs[0], paragraphs[1] if len(paragraphs) > 1 else []


def _parts(text: str) -> Column:
    @F.pandas_udf(PARTS)
    def parts(texts: pd.Series) -> pd.DataFrame:
        rows = [split_quotes(text) for text in texts]
        return pd.DataFrame(rows, columns=["own", "levels", "own_paragraphs", "quoted_paragraphs"])

    return parts(text)


def _parents(replies: DataFrame, originals: DataFrame, keys: list[str]) -> DataFrame:
    """``message_id, parent_id``: the earliest original with the same key,
    where it came before the reply; the largest weight decides."""
    earliest = originals.groupBy(*keys).agg(F.min(F.struct("sent", "message_id")).alias("_first"))
    return (
        replies.join(earliest, keys)
        .where(F.col("_first") < F.struct("sent", "message_id"))
        .groupBy("message_id")
        .agg(F.max_by("_first.message_id", F.struct("_weight", "_first")).alias("parent_id"))
    )


def conversations(messages: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """``message_id, conversation_id, parent_id, depth, sent, text`` for every
    message; ``text`` has no quotes.

    ``messages`` has a unique ``message_id``, ``sent`` (its time or place in
    the archive, never NULL) and ``text``.  Quotes are resolved among messages
    with equal ``scope`` columns, such as the list they were sent to.  A
    conversation is named by its first message; ordered by ``depth`` and
    ``sent`` every reply comes after what it answers.  A message whose quotes
    match nothing, or that has none, begins one.  A NULL text is empty.
    """
    keys = list(scope or [])
    parsed = staged(messages.select("message_id", "sent", *keys, _parts("text").alias("p")).select("message_id", "sent", *keys, "p.*"), "messages")

    def with_key(messages: DataFrame, level: Column) -> DataFrame:
        said = messages.withColumn("_level", level).withColumn("_said", F.get("levels", F.col("_level")))
        answered = F.coalesce(F.get("levels", F.col("_level") + 1), F.lit(""))
        return said.where(F.col("_said") != "").select(
            *at, F.xxhash64("_said", answered).alias("_key"), (-F.col("_level")).alias("_weight")
        )

    at = ["message_id", "sent", *keys]
    quoting = parsed.where(F.size("levels") > 1)
    whole = _parents(
        with_key(quoting, F.explode(F.sequence(F.lit(1), F.size("levels") - 1))),
        with_key(parsed, F.lit(0)).drop("_weight"),
        [*keys, "_key"],
    )
    rest = parsed.where(F.size("quoted_paragraphs") > 0).join(whole, "message_id", "left_anti")
    partly = _parents(
        rest.select(*at, F.explode("quoted_paragraphs").alias("_text")).select(
            *at, F.xxhash64("_text").alias("_key"), F.length("_text").alias("_weight")
        ),
        parsed.select(*at, F.explode("own_paragraphs").alias("_text")).select(*at, F.xxhash64("_text").alias("_key")),
        [*keys, "_key"],
    )
    parents = staged(whole.unionByName(partly), "parents")
    # Each step doubles how far a message sees towards the first one.
    seen = parents.select("message_id", F.col("parent_id").alias("_top"), F.lit(1).alias("depth"))
    seen = staged(seen, "ancestors")
    while True:
        further = seen.select(F.col("message_id").alias("_top"), F.col("_top").alias("_next"), F.col("depth").alias("_more"))
        joined = staged(seen.join(further, "_top", "left"), "ancestors")
        if joined.where("_next IS NOT NULL").isEmpty():
            break
        seen = joined.select(
            "message_id",
            F.coalesce("_next", "_top").alias("_top"),
            (F.col("depth") + F.coalesce("_more", F.lit(0))).alias("depth"),
        )
    return (
        parsed.join(parents, "message_id", "left")
        .join(seen, "message_id", "left")
        .select(
            "message_id",
            F.coalesce("_top", "message_id").alias("conversation_id"),
            "parent_id",
            F.coalesce("depth", F.lit(0)).alias("depth"),
            "sent",
            F.col("own").alias("text"),
        )
    )
