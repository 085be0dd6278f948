"""Turn mail-style messages that quote each other into reply-ordered chats without quotes.

Each message is split into its own lines and the passages it quotes, by nesting
level.  Passages are hashed, and each quoted one is looked up among what earlier
messages of the same mailbox say; the latest message that holds the outermost
known quote is the one replied to.  Following replies up to the first message
gives each conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.llm.common import stored, text_or_empty

MARKS = r"^((?: {0,3}>)+) ?"
# The line above a quote that names its sender.
ATTRIBUTION = r"^(On .+ wrote|Am .+ schrieb .+|Le .+ a écrit|El .+ escribió) ?:$"
PASSAGES = "array<struct<whole: boolean, hash: bigint>>"


def quote_level(line: Column) -> Column:
    """How many quote marks a line begins with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 1), " ", ""))


def passages(lines: Column) -> Column:
    """Hashes of ``lines`` as a whole, of each line, and of each line with the next one, as an array.

    Quote marks, case, empty lines, differences in white space and the lines that name a sender don't count.
    """
    plain = F.transform(lines, lambda x: F.trim(F.regexp_replace(F.regexp_replace(x["line"], MARKS, ""), r"\s+", " ")))
    plain = F.transform(F.filter(plain, lambda x: (x != "") & ~x.rlike(ATTRIBUTION)), F.lower)
    pairs = F.zip_with(plain, F.slice(plain, 2, F.greatest(F.size(plain), F.lit(0))), lambda x, y: F.concat(x, F.lit("\n"), y))
    part = lambda x: F.struct(F.lit(False).alias("whole"), F.xxhash64(x).alias("hash"))
    whole = F.struct(F.lit(True).alias("whole"), F.xxhash64(F.array_join(plain, "\n")).alias("hash"))
    parts = F.transform(F.concat(plain, F.filter(pairs, lambda x: x.isNotNull())), part)
    return F.when(F.size(parts) > 0, F.array_distinct(F.concat(F.array(whole), parts))).otherwise(F.array().cast(PASSAGES))


def latest_sources(said: DataFrame, quoted: DataFrame) -> DataFrame:
    """``quoted`` with the latest earlier message of the mailbox that said the same, as ``source``, where there is one.

    Both are sorted together by mailbox, passage and time, so that no pairs are
    made and a passage that very many messages hold is spread over many tasks.
    """
    key = ["mailbox", "whole", "hash"]
    # A message's own lines come after its quotes, also across blocks, so it is never its own source.
    both = said.withColumn("level", F.lit(0)).unionByName(quoted).withColumn("own", F.col("level") == 0)
    order = ["sent", "message", "own"]
    ordered = both.repartitionByRange(*key, *order).withColumn("block", F.spark_partition_id())
    ordered = stored(said.sparkSession, ordered)
    source = F.when(F.col("own"), F.struct("sent", "message"))
    before = Window.partitionBy("block", *key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # Only passages at the edge of a block are in several blocks: fewer than there are blocks.
    last = ordered.groupBy(*key, "block").agg(F.max(source).alias("last"))
    edges = (
        last.groupBy(*(F.col(k).alias(f"edge_{k}") for k in key))
        .agg(F.min("block").alias("first"), F.max("block").alias("end"), F.collect_list(F.struct("block", "last")).alias("blocks"))
        .where("first < end")
        .drop("first", "end")
    )
    earlier = F.array_max(F.transform(F.filter("blocks", lambda x: (x["block"] < F.col("block")) & x["last"].isNotNull()), lambda x: x["last"]))
    same = [F.col(k).eqNullSafe(F.col(f"edge_{k}")) for k in key]
    return (
        ordered.withColumn("source", F.last(source, ignorenulls=True).over(before))
        .where(~F.col("own"))
        .join(F.broadcast(edges), same, "left")
        .select("message", "level", "whole", F.coalesce("source", earlier).alias("source"))
        .where("source is not null")
    )


def reply_links(messages: DataFrame) -> DataFrame:
    """Each message's number, own text, quote depth and the message it replies to (null if it begins a conversation).

    ``messages`` needs ``mailbox``, ``sent`` (anything with an order),
    ``role`` and ``text``; other columns are ignored.  Only earlier messages of
    the same mailbox are replied to.  The outermost quote that an earlier
    message holds counts: the latest message that says all of it, or else the
    one that most of its lines come from.  Null and empty texts are messages
    that quote nothing, and repeated rows are messages of their own.
    """
    spark = messages.sparkSession
    lines = F.transform(
        F.split(text_or_empty("text"), r"\r?\n"), lambda x: F.struct(quote_level(x).alias("level"), x.alias("line"))
    )
    own = F.filter("lines", lambda x: (x["level"] == 0) & ~F.trim(x["line"]).rlike(ATTRIBUTION))
    levels = F.array_distinct(F.filter(F.transform("lines", lambda x: x["level"]), lambda x: x > 0))
    rows = stored(
        spark,
        messages.select("mailbox", "sent", "role", F.monotonically_increasing_id().alias("message"), lines.alias("lines")).select(
            "message",
            "mailbox",
            "sent",
            "role",
            F.trim(F.array_join(F.transform(own, lambda x: x["line"]), "\n")).alias("text"),
            F.coalesce(F.array_max(F.transform("lines", lambda x: x["level"])), F.lit(0)).alias("quotes"),
            passages(own).alias("said"),
            F.transform(
                levels,
                lambda level: F.struct(
                    level.alias("level"), passages(F.filter("lines", lambda x: x["level"] == level)).alias("passages")
                ),
            ).alias("quoted"),
        ),
    )
    said = rows.select("mailbox", "sent", "message", F.inline("said"))
    quoted = rows.select("mailbox", "sent", "message", F.inline("quoted")).select(
        "mailbox", "sent", "message", "level", F.inline("passages")
    )
    votes = (
        latest_sources(said, quoted)
        .groupBy("message", "level", "source")
        .agg(F.max("whole").alias("whole"), F.count("*").alias("count"))
        .groupBy(F.col("message").alias("reply"))
        .agg(F.max(F.struct(-F.col("level"), "whole", "count", "source"))["source"]["message"].alias("replies_to"))
    )
    return rows.drop("said", "quoted").join(votes, F.col("message") == F.col("reply"), "left").drop("reply")


def conversations(messages: DataFrame) -> DataFrame:
    """Chats of ``messages`` (see ``reply_links``): conversation, depth in it, and each message without its quotes.

    A conversation is known by its first message; ordered by ``depth``, ``sent``
    and ``message``, every reply comes after what it answers.
    """
    spark = messages.sparkSession
    links = stored(spark, reply_links(messages))
    # Each round doubles how far up the replies a message sees, until all see the first message.
    paths = links.select(
        "message", F.coalesce("replies_to", "message").alias("top"), F.col("replies_to").isNotNull().cast("int").alias("depth")
    )
    while True:
        paths = stored(spark, paths)
        above = paths.where("depth > 0").select(F.col("message").alias("at"), F.col("top").alias("next"), F.col("depth").alias("more"))
        if paths.join(above, F.col("top") == F.col("at"), "left_semi").isEmpty():
            break
        paths = paths.join(above, F.col("top") == F.col("at"), "left").select(
            "message", F.coalesce("next", "top").alias("top"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")
        )
    return links.join(paths, "message").select(
        F.col("top").alias("conversation"), "depth", "message", "replies_to", "mailbox", "sent", "role", "text", "quotes"
    )
