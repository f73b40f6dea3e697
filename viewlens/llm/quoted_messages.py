"""Rebuild conversations from messages that quote each other.

Quoted lines start with one ``>`` for each level of quoting.  The sentences of
every level are normalised and hashed, alone and together with the levels
quoted below them.  A quoted sentence belongs to the message that wrote it
unquoted above the same quotations; of several such messages, to the latest one
before the quotation.  A message answers the one it quotes most, and following
these links leads to the start of its conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlens.session import saved

MARK = r"^((?:[ \t]?>)+)"


def parse_lines(text: Column) -> Column:
    """Lines of a text as an array of (level, content); level 0 is not quoted."""

    def parse(line: Column) -> Column:
        mark = F.regexp_extract(line, MARK, 1)
        level = F.length(F.regexp_replace(mark, "[^>]", ""))
        return F.struct(level.alias("level"), F.ltrim(F.substring(line, F.length(mark) + 1, F.length(line))).alias("content"))

    return F.transform(F.split(F.coalesce(text, F.lit("")), r"\r?\n"), parse)


def level_lines(lines: Column, level: Column) -> Column:
    """The contents of one level's lines, without the "... wrote:" that introduces a deeper quotation."""

    def kept(line: Column, i: Column) -> Column:
        following = F.get(lines, i + 1)["level"]
        return (line["level"] == level) & ~(line["content"].rlike(r"wrote:\s*$") & (F.coalesce(following, F.lit(0)) > level))

    return F.transform(F.filter(lines, kept), lambda line: line["content"])


def own_text(lines: Column) -> Column:
    """The lines that are not quoted."""
    return F.trim(F.array_join(level_lines(lines, F.lit(0)), "\n"), F.lit(" \n"))


def passages(messages: DataFrame) -> DataFrame:
    """Every sentence and every level's whole text, as rows (message_id, sent, level, passage, chars, below, key).

    Each has one row for every number ``below`` of levels quoted under it, from
    none to all; ``key`` hashes the passage and these levels.  Quoting often
    breaks lines anew, so a level's lines are joined first; case and white
    space make no difference.
    """
    plain = lambda text: F.trim(F.lower(F.regexp_replace(text, r"\s+", " ")))
    levels = F.array_sort(F.array_distinct(F.concat(F.array(F.lit(0)), F.transform("lines", lambda line: line["level"]))))
    texts = F.transform(levels, lambda level: F.struct(level.alias("level"), plain(F.array_join(level_lines(F.col("lines"), level), " ")).alias("text")))
    part = lambda part: F.struct(F.xxhash64(part).alias("passage"), F.length(part).alias("chars"))
    parts = lambda text: F.transform(F.array_distinct(F.concat(F.split(text, r"(?<=[.!?]) "), F.array(text))), part)
    hashed = F.transform("texts", lambda t: F.struct(t["level"].alias("level"), F.xxhash64(t["text"]).alias("whole"), parts(t["text"]).alias("parts")))
    # Saved, so that later steps which read the rows twice do not parse the texts twice.
    rows = saved(messages.select("message_id", "sent", texts.alias("texts")).select("message_id", "sent", hashed.alias("levels")), "levels")
    rows = rows.select("message_id", "sent", F.col("levels.whole").alias("hashes"), F.posexplode("levels").alias("place", "at"))
    under = F.slice("hashes", F.col("place") + 2, F.size("hashes"))
    rows = rows.select("message_id", "sent", "at.level", under.alias("under"), F.inline("at.parts")).where("chars > 0")
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.size("under"))).alias("below"))
    return rows.withColumn("key", F.xxhash64("passage", "below", F.slice("under", F.lit(1), F.col("below")))).drop("under")


def find_authors(parts: DataFrame) -> DataFrame:
    """Add to each quoted passage its ``author`` (sent, message_id): the latest earlier message that wrote its key unquoted.

    ``possible`` counts all earlier messages that did.  Rows are cut into ranges of key and time, so that a passage found in very
    many messages is spread over many tasks; what one range hands to the next
    is a single row.
    """
    author = F.when(F.col("level") == 0, F.struct("sent", "message_id"))
    parts = parts.repartitionByRange("key", "sent", "message_id").withColumn("range", F.spark_partition_id())
    parts = saved(parts, "passages").withColumn("author", author)
    ends = saved(parts.groupBy("range").agg(F.min("key").alias("first"), F.max("key").alias("key")), "ranges")
    last = parts.join(F.broadcast(ends.select("range", "key")), ["range", "key"])  # a row for each range
    last = last.groupBy("range", "key").agg(F.max("author").alias("author"), F.count("author").alias("authors"))
    edges = last.unionByName(ends.select("range", F.col("first").alias("key")), allowMissingColumns=True)
    before = Window.partitionBy("key").orderBy("range").rangeBetween(Window.unboundedPreceding, -1)
    carried = edges.select("range", "key", F.max("author").over(before).alias("carried"), F.sum("authors").over(before).alias("more"))
    carried = carried.where("carried is not null").distinct()
    # A message's quotations come before what it writes itself.
    within = Window.partitionBy("range", "key").orderBy("sent", "message_id", F.desc("level")).rowsBetween(Window.unboundedPreceding, 0)
    found = parts.withColumns({"author": F.last("author", ignorenulls=True).over(within), "possible": F.count("author").over(within)}).where("level > 0")
    found = found.join(F.broadcast(carried), ["range", "key"], "left")
    found = found.withColumns({"author": F.coalesce("author", "carried"), "possible": F.col("possible") + F.coalesce("more", F.lit(0))})
    return found.where("author is not null").drop("range", "carried", "more")


def find_parents(messages: DataFrame) -> DataFrame:
    """The message that each one answers, as rows (message_id, parent_id, possible_parents), for those that quote an earlier message.

    It is the one quoted with the most characters at the outermost level of
    quoting that leads to any message; of equal ones, the latest.  Each passage
    counts for the author with whom it shares the most levels quoted below.
    ``possible_parents`` counts the earlier messages that wrote the rarest of
    the passages quoted from the parent; above 1, the text leaves open which of
    them is answered, and the latest is taken.
    """
    quotes = find_authors(passages(messages)).groupBy("message_id", "level", "passage", "chars").agg(F.max_by(F.struct("author", "possible"), "below").alias("found"))
    counts = quotes.groupBy("message_id", "level", "found.author").agg(F.sum("chars").alias("chars"), F.min("found.possible").alias("possible"))
    best = counts.groupBy("message_id").agg(F.max(F.struct(-F.col("level"), "chars", "author", "possible")).alias("best"))
    return best.select("message_id", F.col("best.author.message_id").alias("parent_id"), F.col("best.possible").alias("possible_parents"))


def build_conversations(messages: DataFrame) -> DataFrame:
    """Conversations of messages (message_id, sent, text), in reply order.

    Returns (conversation_id, message_id, parent_id, depth, sent, text, possible_parents), sorted
    so that a conversation's messages follow one another and replies come after
    what they answer.  The id of a conversation is that of its first message;
    ``text`` has no quotations, and ``possible_parents`` above 1 marks a parent
    that was chosen among messages with the same text.  A message that quotes no earlier one starts a
    conversation.  Rows without a message_id are left out; of several rows with
    one id, the smallest by (sent, text) stays.
    """
    messages = messages.where("message_id is not null").groupBy("message_id").agg(F.min(F.struct("sent", "text")).alias("row"))
    messages = messages.select("message_id", "row.sent", parse_lines(F.col("row.text")).alias("lines")).withColumn("own", own_text(F.col("lines")))
    parents = saved(find_parents(messages), "parents")
    tree = messages.select("message_id", "sent", F.col("own").alias("text")).join(parents, "message_id", "left")
    tree = tree.join(find_roots(parents), "message_id", "left")
    tree = tree.withColumns({"conversation_id": F.coalesce("root_id", "message_id"), "depth": F.coalesce("depth", F.lit(0))})
    columns = ["conversation_id", "message_id", "parent_id", "depth", "sent", "text", "possible_parents"]
    return tree.select(columns).orderBy("conversation_id", "sent", "message_id")


def find_roots(parents: DataFrame) -> DataFrame:
    """First message above each one and the number of links to it.

    Each round doubles the length of the links that have not yet reached the
    start of their conversation.
    """
    answers = parents.select(F.col("message_id").alias("parent_id"), F.lit(False).alias("done"))
    links = parents.select("message_id", "parent_id").join(answers, "parent_id", "left").select("message_id", F.col("parent_id").alias("root_id"), F.lit(1).alias("depth"), F.coalesce("done", F.lit(True)).alias("done"))
    links = saved(links, "links")
    while not links.where("not done").isEmpty():
        above = links.select(F.col("message_id").alias("root_id"), F.col("root_id").alias("next_id"), F.col("depth").alias("more"), F.col("done").alias("ends"))
        longer = links.where("not done").join(above, "root_id").select("message_id", "next_id", F.col("depth") + F.col("more"), "ends")
        links = saved(links.where("done").unionAll(longer), "links")
    return links.drop("done")
