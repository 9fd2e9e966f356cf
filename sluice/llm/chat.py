r"""Chat turns with typed content parts, rendered as training text through a reversible template.

A turn holds a list of parts: text, or an image, audio clip or document given by its address.  A
visitor turns every part into template text: texts are escaped, attachments become placeholders.
Each attachment is recorded in order with its address and the number of tokens its placeholder
expands to.  A rendered turn reads ``<|turn|>role<|body|>content<|end|>``.

Every control string of the template has the form ``<|name|>``.  Inside texts and roles a backslash is
put between ``<`` and ``|`` (one more, if some are there already), so no text can forge a control
string and unescaping gives back the exact text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_TYPE = "struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"


@dataclass(frozen=True)
class TokenCosts:
    """How many tokens an attachment's placeholder stands for."""

    image_patch: int = 28  # pixels on a side of the square that one token covers
    audio_per_second: float = 25.0
    document_per_page: int = 1024


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_part(text: Column) -> Column:
    """A part that holds only text."""
    empty = {name: F.lit(None).cast(kind).alias(name) for name, kind in (f.split(":") for f in PART_TYPE[7:-1].split(","))}
    return F.struct(*(empty | {"kind": F.lit("text").alias("kind"), "text": text.alias("text")}).values())


def _joined(parts: Column) -> Column:
    """The parts with neighbouring texts made one, so that no control string can arise where they meet."""
    attached = lambda part: F.coalesce(part["kind"].isin("image", "audio", "document"), F.lit(False))
    text = lambda part: F.coalesce(part["text"], F.lit(""))

    def add(done: Column, part: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        longer = last.withField("text", F.concat(text(last), text(part)))
        both_texts = (F.size(done) > 0) & ~attached(last) & ~attached(part)
        return F.when(both_texts, F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(part)))

    return F.aggregate(parts, F.array().cast(f"array<{PART_TYPE}>"), add)


def _visit(part: Column, costs: TokenCosts) -> Column:
    """One part as template text, and its attachment's address and token count (null for text)."""
    pixels = lambda side: F.ceil(F.coalesce(part[side], F.lit(costs.image_patch)) / costs.image_patch)
    tokens = {
        "image": pixels("width") * pixels("height"),
        "audio": F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * costs.audio_per_second),
        "document": F.coalesce(part["pages"], F.lit(1)) * costs.document_per_page,
    }
    content = escape(F.coalesce(part["text"], F.lit("")))
    count = F.lit(None).cast("long")
    for kind, cost in tokens.items():
        content = F.when(part["kind"] == kind, F.lit(f"<|{kind}|>")).otherwise(content)
        count = F.when(part["kind"] == kind, cost.cast("long")).otherwise(count)
    return F.struct(content.alias("content"), part["kind"].alias("kind"), part["uri"].alias("uri"), count.alias("tokens"))


def format_conversations(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    parts: str = "parts",
    trained_role: str = "assistant",
    costs: TokenCosts = TokenCosts(),
) -> DataFrame:
    """One row per conversation: its formatted text in segments, with loss mask and attachments.

    ``parts`` is an array of ``PART_TYPE``.  Result columns: the conversation id; ``segments``, an array
    of ``{text, loss}`` whose texts joined are the formatted conversation and whose ``loss`` marks what a
    model is trained on (the content of ``trained_role``); ``attachments``, an array of ``{kind, uri,
    tokens}`` in the order of their placeholders; ``expanded_tokens``, the sum of their token counts.

    Turns are ordered by ``turn``; a null turn comes first, and ties are ordered by role and content.
    Repeated rows are turns of their own.  A null role, text or list of parts counts as empty, a part of
    unknown kind as its text.  An empty table gives an empty result.
    """
    visited = F.transform(_joined(F.coalesce(F.col(parts), F.array().cast(f"array<{PART_TYPE}>"))), lambda p: _visit(p, costs))
    rendered = turns.select(
        F.col(conversation),
        F.struct(
            F.col(turn).alias("turn"),
            F.coalesce(F.col(role), F.lit("")).alias("role"),
            F.array_join(visited["content"], "").alias("content"),
            F.filter(F.transform(visited, lambda v: v.dropFields("content")), lambda v: v["tokens"].isNotNull()).alias("attachments"),
        ).alias("_turn"),
    )
    grouped = rendered.groupBy(conversation).agg(F.array_sort(F.collect_list("_turn")).alias("_turns"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.transform(
        "_turns",
        lambda t: F.array(
            segment(F.concat(F.lit(TURN), escape(t["role"]), F.lit(BODY)), F.lit(False)),
            segment(t["content"], t["role"] == trained_role),
            segment(F.lit(END), F.lit(False)),
        ),
    )
    attachments = F.flatten(F.col("_turns.attachments"))
    return grouped.select(
        conversation,
        F.flatten(segments).alias("segments"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda total, a: total + a["tokens"]).alias("expanded_tokens"),
    )


def parse_formatted(formatted: Column) -> Column:
    """The turns of a formatted conversation, read back from its text: an array of ``{role, text}``.

    Attachments stay as placeholders in the text.
    """
    turns = F.filter(F.split(formatted, r"<\|end\|>"), lambda t: t != "")
    return F.transform(
        turns,
        lambda t: F.struct(
            unescape(F.substring_index(F.substring(t, len(TURN) + 1, 2**31 - 1), BODY, 1)).alias("role"),
            unescape(F.substring_index(t, BODY, -1)).alias("text"),
        ),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format text conversations (conv_id, turn, role, text) and check what the output holds.

    Turn count and digests are taken from the formatted text itself: all turns read back, and the text
    under the loss mask.
    """
    chats = format_conversations(turns.withColumn("parts", F.array(text_part(F.col("text")))))
    formatted = F.array_join(F.col("segments.text"), "")
    trained = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    read = chats.select("conv_id", "attachments", "expanded_tokens", formatted.alias("_formatted"), trained.alias("_trained"))
    read = read.withColumn("_turns", parse_formatted(F.col("_formatted")))
    lines = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("_trained").cast("long").alias("loss_chars"),
        F.sha2("_trained", 256).alias("loss_sha256"),
        F.length("_formatted").cast("long").alias("formatted_chars"),
        "expanded_tokens",
    )
