"""Conversations rebuilt from mail or forum messages that quote each other, in built-in functions only.

A *passage* is a paragraph at one quote level: 0 is the author's own text, 1 is behind `>`, 2 behind `> >`. Only its
letters and digits count, in lower case, so a quote is recognised after re-wrapping. Passages travel as hashes.
So do their sentences and lines, by which a quote is recognised after it was trimmed or split by inline answers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireledger.llm.frames import (
    number_rows_within_group,
    pack_columns,
    store,
    unpack_columns,
    workspace,
)
from hireledger.operators.shaping import union_all

# A line such as "On Monday, Kim wrote:" that stands before a quote. Most lines are dismissed by their last character.
_ATTRIBUTION_PATTERN = r"(?dm)^(?=.*+(?<=[: \t])).*\bwrote:[ \t]*$(?=\s*>)"
# One of the marks that open a quoted line, with the blanks before it.
_QUOTE_MARKER_PATTERN = r"(?dm)(?:^|\G)[ \t]*+>"
_QUOTED_LINE_PATTERN = r"(?dm)^>.*"
# Lines that are not blank and stand behind equally many marks.
_PASSAGE_PATTERN = r"(?dm)^(>*+)[^\S\n]*+\S.*+(?:\n\1(?!>)[^\S\n]*+\S.*+)*+"
# The ends of sentences other than "!", which stands for them all in a normalised passage.
_SENTENCE_END_PATTERN = r"""[.?…]["'”’»)\]]*+(?!\S)|[。！？]"""
# Unrelated messages share sentences of fewer letters, such as "Thanks in advance", by chance.
_MIN_MATCH_CHARS = 30
_MESSAGE_SORT_COLUMNS = ("sent_at", "message_id", "text_hash", "ticket")
# `monotonically_increasing_id` keeps the partition above these bits.
_ROW_INDEX_BITS = 33


def link_conversations(messages: DataFrame, *, scope: str | None = None) -> DataFrame:
    """Arrange messages (`message_id`, `sent_at`, `text`) into conversations by what they quote.

    Every row comes back once, its `text` without quotes, with these columns, which replace any of the same name:

    - `parent_id`: the message it answers. A quoted passage, and each of its sentences and lines, points to the latest
      earlier message that says it; the shallowest quote level wins, then a message whose own quote matches the next
      level, then the most text in wholly found passages, then the most quoted text. So if the parent is missing, a
      deeper quote links to the nearest ancestor. Short phrases that make up under half of a quoted passage link
      nothing by themselves. Null if no quote is found.
    - `conversation_id`: the id of the message that began the thread, and `depth`: the number of replies since.
    - `turn`: its place in the conversation from 0, by depth and then time, so always after its parent.

    Messages are ordered by `sent_at`, then id, then text, nulls first. Repeated rows are separate messages. A null
    text stays null, and neither quotes nor is quoted. With `scope`, only messages equal in that column are linked.
    """
    # The texts wait in this table while their hashes are linked, and move only in the last join.
    parsed = store(_parse_messages(messages, F.col(scope) if scope else F.lit(0)))
    with workspace(messages.sparkSession) as keep:
        numbered = store(_assign_sequence_numbers(parsed))
        parents = store(
            _choose_parents(_find_quote_sources(_build_passage_keys(numbered)))
        )
        ids = numbered.select("seq", "message_id")
        threaded = numbered.join(_find_thread_roots(parents), "seq", "left").select(
            "seq",
            "ticket",
            F.coalesce("root", "seq").alias("root"),
            F.coalesce("depth", F.lit(0)).alias("depth"),
        )
        placed = keep(
            number_rows_within_group(store(threaded), "root", ["depth", "seq"], "turn")
            .join(ids.toDF("root", "conversation_id"), "root")
            .join(
                store(
                    parents.join(ids.toDF("parent", "parent_id"), "parent").drop(
                        "parent"
                    )
                ),
                "seq",
                "left",
            )
            .drop("root", "seq")
        )
    spoken = (
        parsed.select("row", "ticket")
        .join(placed, "ticket")
        .withColumn("text", F.col("row.text"))
    )
    return unpack_columns(
        spoken, "conversation_id", "turn", "depth", "parent_id", "text"
    )


def build_chat_records(linked: DataFrame, *, turns_per_part: int = 256) -> DataFrame:
    """Linked messages as chat records: `conversation_id`, `part` and `messages`, a list of `role` and `content`.

    A long conversation continues in further parts. Messages that have no text of their own are left out.
    """
    part = F.floor(F.col("turn") / turns_per_part).alias("part")
    turns = F.array_sort(
        F.collect_list(F.struct("turn", "role", F.col("text").alias("content")))
    )
    chats = linked.filter(F.col("text") != "").groupBy("conversation_id", part)
    return chats.agg(
        F.transform(turns, lambda turn: turn.dropFields("turn")).alias("messages")
    )


def _clean_message_text(text: Column) -> Column:
    """The text with line feeds as line ends, without attributions, and with each line's quote marks closed up."""
    unattributed = F.regexp_replace(
        F.replace(text, F.lit("\r\n"), F.lit("\n")), _ATTRIBUTION_PATTERN, ""
    )
    return F.regexp_replace(unattributed, _QUOTE_MARKER_PATTERN, ">")


def _strip_quoted_lines(plain: Column) -> Column:
    own = F.regexp_replace(plain, _QUOTED_LINE_PATTERN, "")
    return F.btrim(F.regexp_replace(own, r"\n{3,}", "\n\n"), F.lit("\n"))


def _parse_messages(messages: DataFrame, scope: Column) -> DataFrame:
    """Each message's `row` without quotes, its `passages` and what orders it. Once stored, `ticket` names it."""
    whole = pack_columns(
        messages,
        scope=scope,
        sent_at=F.col("sent_at"),
        message_id=F.col("message_id"),
        text_hash=F.xxhash64("text"),
        ticket=F.monotonically_increasing_id(),
        plain=_clean_message_text(F.col("text")),
    ).withColumn("normalised", _normalise_passages("plain"))
    spoken = F.col("row").withField("text", _strip_quoted_lines(F.col("plain")))
    return whole.select(
        spoken.alias("row"),
        _hash_passages("normalised", "scope").alias("passages"),
        *_MESSAGE_SORT_COLUMNS,
    )


def _assign_sequence_numbers(parsed: DataFrame) -> DataFrame:
    """Give each message a `seq` that rises with time. Its high bits name a period that fits one task."""
    ordered = (
        parsed.drop("row")
        .repartitionByRange(*_MESSAGE_SORT_COLUMNS)
        .sortWithinPartitions(*_MESSAGE_SORT_COLUMNS)
    )
    return ordered.select(
        "ticket", "passages", "message_id", F.monotonically_increasing_id().alias("seq")
    )


def _normalise_passages(plain: str) -> Column:
    """The `level` and `text` of each passage in a message's plain lines: letters, digits, sentence and line ends."""

    def normalise(passage: Column) -> Column:
        level = F.regexp_instr(passage, F.lit("[^>]")) - 1
        ended = F.regexp_replace(passage, _SENTENCE_END_PATTERN, "!")
        # Spaces are most of what goes, and a plain replacement is much cheaper than a match for each.
        text = F.regexp_replace(
            F.lower(F.replace(ended, F.lit(" "))), r"[^\p{L}\p{N}!\n]+", ""
        )
        return F.struct(level.alias("level"), text.alias("text"))

    return F.transform(
        F.regexp_extract_all(plain, F.lit(_PASSAGE_PATTERN), 0), normalise
    )


def _hash_passages(normalised: str, scope: str) -> Column:
    """The `level`, `chars` and `hash` of each passage, then of its sentences and lines, and their `share` of it."""

    def sentences(text: Column) -> Column:
        return F.split(F.replace(text, F.lit("\n")), "!")

    def letters(text: Column) -> Column:
        return F.replace(F.replace(text, F.lit("\n")), F.lit("!"))

    def in_pieces(level: Column, text: Column, pieces: Column) -> Column:
        size = F.length(letters(text))
        return F.struct(
            level.alias("level"),
            size.alias("size"),
            F.array_remove(pieces, "").alias("pieces"),
        )

    def cut(passage: Column) -> Column:
        text = passage["text"]
        pieces = F.concat(
            F.array(letters(text)),
            sentences(text),
            F.split(F.replace(text, F.lit("!")), "\n"),
        )
        return in_pieces(passage["level"], text, F.array_distinct(pieces))

    def rejoin(level: Column) -> Column:
        """The sentences that run on from one quoted passage into the next of its level."""
        texts = F.filter(normalised, lambda passage: passage["level"] == level)["text"]
        joined, apart = (
            F.when(F.size(texts) > 1, F.array_join(texts, end)).otherwise("")
            for end in ("", "!")
        )
        return in_pieces(
            level, joined, F.array_except(sentences(joined), sentences(apart))
        )

    def describe(passage: Column) -> Column:
        return F.transform(
            passage["pieces"],
            lambda piece: F.struct(
                passage["level"].alias("level"),
                F.length(piece).alias("chars"),
                (F.length(piece) / passage["size"]).cast("float").alias("share"),
                F.xxhash64(scope, piece).alias("hash"),
            ),
        )

    quote_levels = F.array_remove(F.array_distinct(F.col(normalised)["level"]), 0)
    return F.flatten(
        F.transform(
            F.concat(F.transform(normalised, cut), F.transform(quote_levels, rejoin)),
            describe,
        )
    )


def _build_passage_keys(numbered: DataFrame) -> DataFrame:
    """Each piece as `seq`, `level`, `chars`, `share` and `key`: alone, and `nested` with the passage it answers."""

    def first_at(level: Column) -> Column:
        place = F.array_position("passages.level", level).cast("int")
        return F.struct(level, F.element_at("passages.hash", place))

    firsts = F.map_from_entries(
        F.transform(F.array_distinct("passages.level"), first_at)
    )
    passages = numbered.withColumn("firsts", firsts).select(
        "seq", "firsts", F.inline("passages")
    )
    answered = F.try_element_at("firsts", F.col("level") + 1)
    keys = F.array("hash", F.when(F.isnotnull(answered), F.xxhash64("hash", answered)))
    keyed = passages.select(
        "seq", "level", "chars", "share", F.posexplode(keys).alias("nested", "key")
    )
    return keyed.dropna(subset="key")


def _find_quote_sources(passages: DataFrame) -> DataFrame:
    """Join each quoted passage to its `original`, the latest earlier message that says it.

    A stock phrase may be said and quoted millions of times, so this as-of join never pairs them up: each period
    looks back within itself, and otherwise takes the last original of the periods before.
    """
    said = F.when(F.col("level") == 0, F.col("seq"))
    passage = ["key", "chars"]
    events = passages.withColumn("period", F.shiftright("seq", _ROW_INDEX_BITS))
    periods_before = (
        Window.partitionBy(*passage)
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = (
        events.groupBy(*passage, "period")
        .agg(F.max(said).alias("last"))
        .select(*passage, "period", F.max("last").over(periods_before).alias("carried"))
        .filter(F.isnotnull("carried"))
    )
    earlier = (
        Window.partitionBy(*passage, "period")
        .orderBy("seq")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    quotes = events.withColumn("nearby", F.max(said).over(earlier)).filter(
        F.col("level") > 0
    )
    found = quotes.join(carried, [*passage, "period"], "left").withColumn(
        "original", F.coalesce("nearby", "carried")
    )
    return found.filter(F.isnotnull("original"))


def _choose_parents(quotes: DataFrame) -> DataFrame:
    whole = F.sum(F.when(F.col("share") == 1, F.col("chars")))
    claim = F.struct(
        -F.min("level"), F.max("nested"), whole, F.sum("chars"), "original"
    )
    telling = (F.sum(F.when(F.col("nested") == 0, F.col("share"))) >= 0.5) | (
        F.max("share") >= 0.5
    )
    telling |= F.max("chars") >= _MIN_MATCH_CHARS
    claims = (
        quotes.repartition("seq")
        .groupBy("seq", "original")
        .agg(claim.alias("claim"), telling.alias("telling"))
    )
    return (
        claims.filter("telling")
        .groupBy("seq")
        .agg(F.max_by("original", "claim").alias("parent"))
    )


def _find_thread_roots(parents: DataFrame) -> DataFrame:
    """Each reply's `root` and `depth`. Every pass doubles the distance climbed by the replies still on their way."""
    arrived = []
    climbing = parents.select(
        "seq", F.col("parent").alias("root"), F.lit(1).cast("long").alias("depth")
    )
    while True:
        known = union_all([climbing.withColumn("done", F.lit(False)), *arrived])
        climbed = store(
            climbing.join(
                known.toDF("root", "further", "more", "done"), "root", "left"
            ).select(
                "seq",
                F.coalesce("further", "root").alias("root"),
                (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                F.coalesce("done", F.lit(True)).alias("done"),
            )
        )
        arrived.append(climbed.filter("done"))
        climbing = climbed.filter(~F.col("done")).drop("done")
        if climbing.isEmpty():
            return union_all(arrived).drop("done")
