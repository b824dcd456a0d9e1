"""Chat threads from messages that quote each other, with Spark functions alone.

A line's quote level is the number of ``>`` marks in front of it.  Lines of one
level that follow each other form passages, parted by blank lines.  A passage
is known by the hash of its words in lower case, so re-wrapped quotes still
match.  A quoted passage is linked to the latest earlier message of its
conversation that wrote the same passage itself, and only linked passages are
taken out: a quote of something else, or code such as ``>>> x``, is the author's.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnscore.llm.storage import saved

_MARKS = r"^(?:[ \t]*>)+"
_LINE_END = r"\r?\n"
_MESSAGE = ["conv_id", "turn", "text_hash"]


def without_lines(text: Column, quoted: Column) -> Column:
    """A text without the lines at the ``quoted`` places (from 0) and without blank lines at either end."""
    own = F.filter(F.split(text, _LINE_END), lambda line, place: ~F.array_contains(quoted, place))
    return F.regexp_replace(F.array_join(own, "\n"), r"^\s+|\s+$", "")


def passages(messages: DataFrame) -> DataFrame:
    """``conv_id, turn, text_hash, level, passage_hash, lines`` for every passage of every message.

    ``level`` is 0 for what the author wrote; ``lines`` are the passage's places in the text.  Groups are no larger than a message.
    """
    known = messages.where(F.col("conv_id").isNotNull() & F.col("turn").isNotNull())
    known = known.select("conv_id", "turn", "text", F.xxhash64("text").alias("text_hash")).dropDuplicates(_MESSAGE)
    lines = known.select(*_MESSAGE, F.posexplode(F.split("text", _LINE_END)).alias("line", "text"))
    marks = F.regexp_replace(F.regexp_extract("text", _MARKS, 0), "[^>]", "")
    words = F.trim(F.regexp_replace(F.lower(F.regexp_replace("text", _MARKS, "")), r"\s+", " "))
    lines = lines.select(*_MESSAGE, "line", F.length(marks).alias("level"), words.alias("words"))
    order = Window.partitionBy(_MESSAGE).orderBy("line")
    opens = (F.col("level") != F.lag("level", 1, -1).over(order)) | (F.lag("words", 1, "").over(order) == "")
    runs = lines.withColumn("opens", opens.cast("int")).withColumn("passage", F.sum("opens").over(order))
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line", "words"))), lambda x: x["words"]), " ")
    whole = runs.where(F.col("words") != "").groupBy(*_MESSAGE, "passage", "level").agg(joined.alias("words"), F.collect_list("line").alias("lines"))
    return whole.select(*_MESSAGE, "level", F.xxhash64("words").alias("passage_hash"), "lines")


def linked_quotes(messages: DataFrame) -> DataFrame:
    """The quoted passages with a known original, and the turn ``source`` that wrote it.

    Originals and quotes of one passage are read in order of turn, so a passage
    that is repeated many times is never paired with itself.
    """
    found = passages(messages)
    # At one turn quotes come first, so that a message cannot quote itself.
    order = Window.partitionBy("conv_id", "passage_hash").orderBy("turn", F.col("level") == 0)
    original = F.when(F.col("level") == 0, F.col("turn"))
    latest = F.last(original, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return found.withColumn("source", latest).where((F.col("level") > 0) & F.col("source").isNotNull())


def reply_links(linked: DataFrame) -> DataFrame:
    """``conv_id, turn, parent``: the turn that each quoting message replies to.

    A message replies to what it quotes at the lowest level found, and of
    several such turns to the latest.
    """
    best = F.min(F.struct(F.col("level"), (-F.col("source")).alias("back")))
    return linked.groupBy("conv_id", "turn").agg(best.alias("best")).select("conv_id", "turn", (-F.col("best.back")).alias("parent"))


def threads(links: DataFrame) -> DataFrame:
    """``conv_id, turn, parent, thread, depth``: the first turn of a reply's thread and the steps to it.

    Every round doubles the steps that are known, so long threads take few
    rounds, and only replies that have not reached their first turn go on.
    """
    going = saved(links.select("conv_id", "turn", "parent", F.col("parent").alias("thread"), F.lit(1).alias("depth")), "threads")
    arrived: list[DataFrame] = []
    while True:
        known = reduce(DataFrame.union, arrived, going)
        above = known.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("higher"), F.col("depth").alias("more"))
        joined = going.join(above, ["conv_id", "thread"], "left")
        stepped = saved(
            joined.select(
                "conv_id",
                "turn",
                "parent",
                F.coalesce("higher", "thread").alias("thread"),
                (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                F.col("higher").isNotNull().alias("moved"),
            ),
            "threads",
        )
        arrived.append(stepped.where(~F.col("moved")).drop("moved"))
        going = stepped.where("moved").drop("moved")
        if going.isEmpty():
            return reduce(DataFrame.union, arrived)


def format_chat(messages: DataFrame) -> DataFrame:
    """Every message of ``conv_id, turn, role, text`` with its place in a thread, without linked quotes.

    ``conv_id, turn, role, text, parent, thread, depth, chat``, sorted by
    ``conv_id, thread, depth, turn``: a thread's messages stand together, and
    every reply comes after what it replies to.  A message that quotes nothing known opens a thread at depth 0 with a
    null parent; so does one without conversation or turn.  ``chat`` is the
    message under its role (``user`` if null); a null text is an empty message.
    Repeated rows each appear; different texts of one turn share its place.
    """
    linked = saved(linked_quotes(messages).select(*_MESSAGE, "level", "source", "lines"), "linked-quotes")
    placed = threads(reply_links(linked))
    quoted = linked.groupBy(*_MESSAGE).agg(F.flatten(F.collect_list("lines")).alias("quoted"))
    rows = messages.select("conv_id", "turn", "role", "text", F.xxhash64("text").alias("text_hash"))
    rows = rows.join(quoted, _MESSAGE, "left").join(placed, ["conv_id", "turn"], "left")
    nothing = F.array().cast("array<int>")
    rows = rows.withColumn("text", without_lines(F.coalesce("text", F.lit("")), F.coalesce("quoted", nothing)))
    role = F.coalesce("role", F.lit("user"))
    chats = rows.select(
        "conv_id",
        "turn",
        "role",
        "text",
        "parent",
        F.coalesce("thread", "turn").alias("thread"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
        F.concat(F.lit("<|"), role, F.lit("|>\n"), F.col("text"), F.lit("\n")).alias("chat"),
    )
    return chats.orderBy("conv_id", "thread", "depth", "turn")
