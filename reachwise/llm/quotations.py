"""Rebuilds conversations from messages that quote each other.

Lines that start with ``>`` are quoted, one level per mark.  A message is cut into
passages, which are successive lines of one level, and what stands on each level is hashed
as a whole and by paragraph, line and sentence, as replies often keep only part of what they
answer.  A quoted piece names the last message before that wrote it; the message to which
most of the shallowest quotes lead is what is replied to.  Following the replies up to the first
message gives each conversation and the order in it, and the quotes can go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachwise.llm.tables import once
from reachwise.workspace import checkpointed

_MARKS = r"^(?:[ \t]*>)+"
#: A last line that ends with a colon, as in "They wrote:".
_INTRODUCTION = r"(?:^|\n)[^\n]*:\s*$"


def passages(text: Column) -> Column:
    """The passages of a text, as an array of ``level`` and ``body``; level 0 is the message's own.

    A line that ends with a colon right before a deeper quote introduces it and is left out.
    """
    lines = F.transform(
        F.split(F.coalesce(text.cast("string"), F.lit("")), "\r?\n"),
        lambda line: F.struct(F.regexp_count(F.regexp_extract(line, _MARKS, 0), F.lit(">")).alias("level"), F.regexp_replace(line, _MARKS + " ?", "").alias("line")),
    )

    def joined(lines: Column) -> Column:
        starts = F.filter(F.transform(lines, lambda line, i: F.when((i == 0) | (line["level"] != F.get(lines, i - 1)["level"]), i)), lambda i: i.isNotNull())
        ends = once(starts, lambda starts: F.zip_with(starts, F.slice(starts, 2, F.size(starts)), lambda a, b: F.struct(a.alias("a"), F.coalesce(b, F.size(lines)).alias("b"))))
        level = lambda place: F.get(lines, place)["level"]
        body = lambda span: F.array_join(F.slice(lines, span["a"] + 1, span["b"] - span["a"])["line"], "\n")
        said = lambda span: F.when(level(span["b"]) > level(span["a"]), F.regexp_replace(body(span), _INTRODUCTION, "")).otherwise(body(span))
        return F.transform(ends, lambda span: F.struct(level(span["a"]).alias("level"), said(span).alias("body")))

    return once(lines, joined)


def _plain(body: Column) -> Column:
    """A text without what case, blanks and line breaks change."""
    return F.trim(F.regexp_replace(F.lower(body), r"\s+", " "))


def pieces(bodies: Column) -> Column:
    """The distinct plain texts by which passages of one level can be known: all of them, paragraphs, lines and sentences."""

    def cut(whole: Column) -> Column:
        paragraphs = F.transform(F.split(whole, r"\n\s*\n"), _plain)
        sentences = F.flatten(F.transform(paragraphs, lambda p: F.split(p, "(?<=[.!?]) ")))
        return F.array_distinct(F.concat(F.array(_plain(whole)), paragraphs, F.transform(F.split(whole, "\n"), _plain), sentences))

    return F.filter(once(F.array_join(bodies, "\n\n"), cut), lambda piece: piece != "")


def link_quotations(messages: DataFrame) -> DataFrame:
    """``thread, message_id, parent_id, conversation_id, depth, own_text`` for every row of ``messages``.

    ``messages`` has ``thread`` (messages are looked up within it; null is a thread too),
    ``message_id``, ``sent`` (any order in time) and ``text``.  The parent is the message of
    the thread that wrote most of what is quoted; of several with the same words, the last one
    before the reply.  ``depth`` counts the replies
    from the first message, whose id is the conversation's.  Messages without a quote that is
    found start a conversation.  Texts without words and null ids quote nothing and aren't
    quoted.  Repeated ids are one message, with its earliest text.  Other columns are ignored.
    """
    rows = messages.select(F.col("thread"), F.col("message_id"), F.struct("sent", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).alias("first"))
    rows = rows.where("message_id IS NOT NULL").groupBy("thread", "message_id").agg(F.min("first").alias("first")).unionByName(rows.where("message_id IS NULL"))
    cut = checkpointed(rows.select("thread", "message_id", "first.sent", passages(F.col("first.text")).alias("passages")), "passages")
    own = F.array_join(F.transform(F.filter("passages", lambda p: p["level"] == 0), lambda p: p["body"]), "\n")
    levels = cut.where("message_id IS NOT NULL").select("thread", "message_id", "sent", "passages", F.explode(F.array_distinct("passages.level")).alias("level"))
    bodies = F.transform(F.filter("passages", lambda p: p["level"] == F.col("level")), lambda p: p["body"])
    found = levels.select("thread", "message_id", "sent", "level", F.explode(pieces(bodies)).alias("piece"))
    found = found.select("thread", "message_id", "sent", "level", F.unhex(F.md5("piece")).alias("mark"), F.length("piece").alias("size"))
    # Only earlier messages can be quoted, so replies never form a circle: a message's quotes come before its own words.
    before = Window.partitionBy("thread", "mark").orderBy("sent", "message_id", F.col("level") == 0).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    author = F.last(F.when(F.col("level") == 0, F.struct("sent", "message_id")), ignorenulls=True).over(before)
    met = found.withColumn("author", author).where("level > 0 AND author IS NOT NULL")
    met = met.groupBy("thread", "message_id", "level", "author").agg(F.sum("size").alias("size"))
    parents = met.groupBy("thread", "message_id").agg(F.max(F.struct(-F.col("level"), "size", "author")).alias("best")).select("thread", "message_id", F.col("best.author.message_id").alias("parent_id"))

    replies = _roots(checkpointed(parents, "replies"))
    own = F.array_join(F.transform(F.filter("passages", lambda p: p["level"] == 0), lambda p: p["body"]), "\n")
    known = cut.select("thread", "message_id", F.trim(own, F.lit("\n")).alias("own_text"))
    out = known.join(replies.select(F.col("thread").alias("t"), F.col("message_id").alias("m"), "parent_id", "root", "depth"), F.col("thread").eqNullSafe(F.col("t")) & (F.col("message_id") == F.col("m")), "left")
    return out.select("thread", "message_id", "parent_id", F.coalesce("root", "message_id").alias("conversation_id"), F.coalesce("depth", F.lit(0).cast("bigint")).alias("depth"), "own_text")


def _roots(links: DataFrame) -> DataFrame:
    """``links`` with the first message above each one and its distance.

    Each round doubles how far a message sees, so a chain of n replies takes log n rounds;
    messages that have reached their first one sit the rest out.
    """
    active = links.withColumn("root", F.col("parent_id")).withColumn("depth", F.lit(1).cast("bigint"))
    done = None
    while True:
        known = active if done is None else done.unionByName(active)
        up = known.select(F.col("thread").alias("t"), F.col("message_id").alias("m"), F.col("root").alias("next_root"), F.col("depth").alias("more"))
        joined = active.join(up, F.col("thread").eqNullSafe(F.col("t")) & (F.col("root") == F.col("m")), "left")
        moved = joined.select("thread", "message_id", "parent_id", F.coalesce("next_root", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("m").isNotNull().alias("moved"))
        moved = checkpointed(moved, "roots")
        still = moved.where("NOT moved").drop("moved")
        done = still if done is None else done.unionByName(still)
        active = moved.where("moved").drop("moved")
        if active.isEmpty():
            return done
