"""Conversations as training text, written and read back with Spark expressions.

A user turn stands between ``[INST]`` and ``[/INST]``, an assistant turn
between ``<s>`` and ``</s>``, a system turn between ``[SYS]`` and ``[/SYS]``;
any other role is named: ``[ROLE]tool[TEXT]...[/ROLE]``.  Adjacent turns of one
role share one pair of marks, with ``[AND]`` between their texts.  A mark inside
a text gets a backslash after its bracket, and marks that already have some get
one more, so texts can hold anything and come back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKS = {"user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>"), "system": ("[SYS]", "[/SYS]")}
OTHER = ("[ROLE]", "[/ROLE]")
NAMED, AND = "[TEXT]", "[AND]"

# Turns of a long conversation that are worked on together.
GROUP = 128

_MARK = r"(/?s>|/?(?:INST|SYS|ROLE)\]|(?:TEXT|AND)\])"
_TURN = r"(?s)(?:\[(?:INST|SYS|ROLE)\]|<s>).*?(?:\[/(?:INST|SYS|ROLE)\]|</s>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _MARK, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + _MARK, "$1$2$3")


def _opening(role: Column) -> Column:
    out = F.concat(F.lit(OTHER[0]), escape(role), F.lit(NAMED))
    for name, (mark, _) in MARKS.items():
        out = F.when(role == name, mark).otherwise(out)
    return out


def _closing(role: Column) -> Column:
    out = F.lit(OTHER[1])
    for name, (_, mark) in MARKS.items():
        out = F.when(role == name, mark).otherwise(out)
    return out


def _changes(turns: Column) -> Column:
    """Places, from 1, of the turns whose role differs from the one before."""
    changed = lambda at: (at == 1) | (F.get(turns, at - 2)["role"] != F.get(turns, at - 1)["role"])
    return F.filter(F.sequence(F.lit(1), F.size(turns)), changed)


def _merge(turns: Column, starts: Column) -> Column:
    """Blocks (role, escaped texts) of adjacent turns of one role, in order; each begins at one of ``starts``."""
    def block(start: Column, k: Column) -> Column:
        end = F.coalesce(F.get(starts, k + 1), F.size(turns) + 1)
        texts = F.transform(F.slice(turns, start, end - start), lambda t: escape(t["text"]))
        return F.struct(F.get(turns, start - 1)["role"].alias("role"), texts.alias("texts"))

    return F.transform(starts, block)


def _grouped(items: Column) -> Column:
    """``items`` in consecutive groups of ``GROUP``, so that no step works through a whole long list for each item."""
    last = F.greatest(F.floor((F.size(items) - 1) / GROUP), F.lit(0)).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda g: F.slice(items, g * GROUP + 1, GROUP))


def _running_sums(numbers: Column) -> Column:
    """For each number, the sum of all up to it."""
    def sums(values: Column) -> Column:
        add = lambda done, x: F.concat(done, F.array(F.coalesce(F.get(done, F.size(done) - 1), F.lit(0)) + x))
        return F.aggregate(values, F.array().cast("array<int>"), add)

    # Each group's own sums, then what all groups before it come to.
    inner = F.transform(_grouped(numbers), sums)
    placed = lambda groups: F.transform(F.array(sums(F.transform(groups, lambda g: F.coalesce(F.get(g, F.size(g) - 1), F.lit(0))))), lambda totals: F.transform(
        groups, lambda g, k: F.transform(g, lambda x: x + F.coalesce(F.get(totals, k - 1), F.lit(0)))))
    return F.flatten(F.flatten(F.flatten(F.transform(F.array(inner), placed))))


def _pieces(blocks: Column) -> Column:
    """Each text's role and length, with the lengths of the marks right before and after it."""
    def block(b: Column) -> Column:
        def piece(text: Column, k: Column) -> Column:
            before = F.when(k == 0, F.length(_opening(b["role"]))).otherwise(len(AND))
            after = F.when(k == F.size(b["texts"]) - 1, F.length(_closing(b["role"]))).otherwise(0)
            return F.struct(b["role"].alias("role"), before.alias("before"), F.length(text).alias("length"), after.alias("after"))

        return F.transform(b["texts"], piece)

    return F.flatten(F.transform(blocks, block))


def _loss_spans(pieces: Column, ends: Column) -> Column:
    """Start (from 1) and length, in code points, of each assistant text."""
    span = lambda p, end: F.when(p["role"] == "assistant", F.struct((end - p["after"] - p["length"] + 1).alias("start"), p["length"].alias("length")))
    return F.filter(F.zip_with(pieces, ends, span), lambda s: s.isNotNull())


def format_chats(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation: its id, ``formatted`` and ``loss_spans``.

    ``loss_spans`` are the places (start from 1, length, in code points) of the
    assistant's texts, which are what a model should learn to write.  Turns are
    ordered by ``turn``, equal turns by role and text; turns without a number
    come first.  A null text is empty, a null role is a role without a name.
    Repeated rows are turns of their own.  Rows without a conversation id form
    one conversation.  An empty table gives an empty table.
    """
    one = F.struct(turns[turn].alias("turn"), F.coalesce(turns[role], F.lit("")).alias("role"), F.coalesce(turns[text], F.lit("")).alias("text"))
    blocks = (turns.select(turns[conversation].alias("id"), one.alias("one")).groupBy("id").agg(F.sort_array(F.collect_list("one")).alias("turns"))
              .select("id", "turns", _changes(F.col("turns")).alias("starts")).select("id", _merge(F.col("turns"), F.col("starts")).alias("blocks")))
    written = F.transform("blocks", lambda b: F.concat(_opening(b["role"]), F.array_join(b["texts"], AND), _closing(b["role"])))
    lengths = F.transform("pieces", lambda p: p["before"] + p["length"] + p["after"])
    placed = (blocks.select("id", F.array_join(written, "").alias("formatted"), _pieces(F.col("blocks")).alias("pieces"))
              .select("id", "formatted", "pieces", lengths.alias("lengths")).select("id", "formatted", "pieces", _running_sums(F.col("lengths")).alias("ends")))
    return placed.select(F.col("id").alias(conversation), "formatted", _loss_spans(F.col("pieces"), F.col("ends")).alias("loss_spans"))


def read_chat(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation was written from."""
    def turns(block: Column) -> Column:
        role, inner = F.lit(None).cast("string"), F.lit(None).cast("string")
        for name, (opening, closing) in {**MARKS, "": OTHER}.items():
            here = F.startswith(block, F.lit(opening))
            body = F.substring(block, F.lit(len(opening) + 1), F.length(block) - len(opening) - len(closing))
            if not name:
                role = F.when(here, unescape(F.substring_index(body, NAMED, 1))).otherwise(role)
                body = F.substring(body, F.length(F.substring_index(body, NAMED, 1)) + len(NAMED) + 1, F.length(body))
            else:
                role = F.when(here, F.lit(name)).otherwise(role)
            inner = F.when(here, body).otherwise(inner)
        return F.transform(F.split(inner, r"\[AND\]", -1), lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0)), turns))


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    def texts(group: Column) -> Column:
        first, last = F.get(group, F.lit(0)), F.get(group, F.size(group) - 1)
        # Cut out once for the whole group: finding a place means counting code points from the start.
        stretch = F.substring(formatted, first["start"], last["start"] + last["length"] - first["start"])
        cut = lambda text: F.transform(group, lambda s: unescape(F.substring(text, s["start"] - first["start"] + 1, s["length"])))
        return F.array_join(F.flatten(F.transform(F.array(stretch), cut)), "")

    return F.array_join(F.transform(_grouped(spans), texts), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation, as counts and digests."""
    read = F.transform(read_chat(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (format_chats(turns).withColumn("read", read).withColumn("learned", learned_text(F.col("formatted"), F.col("loss_spans")))
            .select("conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(F.array_join("read", ""), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
