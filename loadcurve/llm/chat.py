"""Conversations as training text: typed content parts, turn marks, and a loss mask.

Every message is a list of parts. Text parts are written out; images, audio and
documents become placeholders in their place, with a reference to the attachment and
the number of tokens the placeholder expands to. Strings in a text that would read as
control strings get a backslash after their first character, which reading removes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Marks of a turn's start and end, of a line break in a role, and behind a text that ends like a control string's start.
TURN, END, LINE, JOIN = "<|turn|>", "<|end|>", "<|line|>", "<|join|>"
#: Beginnings and rests of control strings of this and other common templates.
_CONTROL = r"(\||/?s>|/?SYS>|/?INST\])"
_OPEN = r"([<\[])"

#: Tokens per image tile of 336 pixels, per second of audio and per document page.
TILE, TOKENS_PER_TILE, TOKENS_PER_SECOND, TOKENS_PER_PAGE = 336, 576, 25, 1000


def escape(text: Column) -> Column:
    """``text`` without control strings; ``unescape`` gives it back, also when texts are joined."""
    open_end = F.when(F.regexp_like(text, F.lit(_OPEN + r"\\*$")), JOIN).otherwise("")
    return F.concat(F.regexp_replace(text, _OPEN + r"(\\*)" + _CONTROL, r"$1\\$2$3"), open_end)


def unescape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit(JOIN), F.lit("")), _OPEN + r"\\(\\*)" + _CONTROL, r"$1$2$3")


def _tiles(pixels: Column) -> Column:
    return F.greatest(F.ceil(F.coalesce(pixels, F.lit(TILE)) / TILE), F.lit(1))


class PartVisitor:
    """What each type of part becomes; subclasses change or add ``visit_`` methods.

    A method takes the part and returns its written form and the tokens it expands to,
    NULL for text that the tokenizer counts.
    """

    def visit_text(self, part: Column) -> tuple[Column, Column]:
        return escape(F.coalesce(part["text"], F.lit(""))), F.lit(None)

    def visit_image(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|image|>"), _tiles(part["width"]) * _tiles(part["height"]) * TOKENS_PER_TILE

    def visit_audio(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|audio|>"), F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * TOKENS_PER_SECOND)

    def visit_document(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|document|>"), F.coalesce(part["pages"], F.lit(1)) * TOKENS_PER_PAGE

    def visit_other(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|attachment|>"), F.lit(0)

    def visit(self, part: Column) -> Column:
        """The written form, type, reference and expanded tokens of one part."""
        written, tokens = self.visit_other(part)
        for name in sorted(n for n in dir(self) if n.startswith("visit_") and n != "visit_other"):
            here = part["type"] == name.removeprefix("visit_")
            own = getattr(self, name)(part)
            written, tokens = F.when(here, own[0]).otherwise(written), F.when(here, own[1]).otherwise(tokens)
        return F.struct(written.alias("written"), part["type"].alias("type"), part["uri"].alias("uri"), tokens.cast("bigint").alias("tokens"))


def text_part(text: Column) -> Column:
    """A message that is only text, as a list of parts."""
    return F.array(F.named_struct(
        F.lit("type"), F.lit("text"), F.lit("text"), F.coalesce(text, F.lit("")), F.lit("uri"), F.lit(None).cast("string"),
        F.lit("width"), F.lit(None).cast("int"), F.lit("height"), F.lit(None).cast("int"),
        F.lit("seconds"), F.lit(None).cast("double"), F.lit("pages"), F.lit(None).cast("int")))


def format_conversations(messages: DataFrame, visitor: PartVisitor | None = None, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation of messages (conv_id, turn, role, parts).

    ``formatted`` is the text of all turns in order, ``loss_mask`` the ranges in it (code
    points, ends exclusive) with texts of ``trained_role``, ``attachments`` the parts that
    are not text, in the order of their placeholders, and ``attachment_tokens`` what they
    expand to. Messages with equal or NULL turns follow role and text; a NULL role is
    empty; NULL parts are an empty message. Messages with a NULL conv_id form one
    conversation.
    """
    visitor = visitor or PartVisitor()
    parts = F.transform(F.coalesce("parts", F.array().cast(messages.schema["parts"].dataType)), visitor.visit)
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(LINE))
    turns = messages.select("conv_id", "turn", "role", parts.alias("parts"), F.concat(F.lit(TURN), role, F.lit("\n")).alias("head"))
    turns = turns.withColumn("body", F.array_join("parts.written", ""))
    turns = turns.withColumn("written", F.concat("head", "body", F.lit(END)))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    before = F.coalesce(F.sum(F.char_length("written")).over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    turns = turns.withColumn("number", F.row_number().over(in_order)).withColumn("start", before + F.char_length("head"))
    mask = F.when(F.col("role") == trained_role, F.struct("start", (F.col("start") + F.char_length("body")).alias("end")))
    placed = F.sort_array(F.collect_list(F.struct("number", "written", mask.alias("mask"),
                                                  F.filter("parts", lambda p: p["type"] != "text").alias("attachments"))))
    whole = turns.groupBy("conv_id").agg(placed.alias("turns"))
    attachments = F.transform(F.flatten("turns.attachments"), lambda p: F.struct(p["type"].alias("type"), p["uri"].alias("uri"), p["tokens"].alias("tokens")))
    return whole.select(
        "conv_id", F.array_join("turns.written", "").alias("formatted"), F.array_compact("turns.mask").alias("loss_mask"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("bigint"), lambda n, p: n + F.coalesce(p["tokens"], F.lit(0))).alias("attachment_tokens"))


def read_turns(formatted: Column) -> Column:
    """The roles and texts of a formatted conversation, unescaped and in order."""

    def turn(written: Column) -> Column:
        role = F.substring_index(written, "\n", 1)
        body = F.substr(written, F.char_length(role) + 2, F.char_length(written) - F.char_length(role) - 1 - len(END))
        return F.struct(unescape(F.replace(role, F.lit(LINE), F.lit("\n"))).alias("role"), unescape(body).alias("text"))

    return F.transform(F.array_remove(F.split(formatted, r"<\|turn\|>"), ""), turn)


def masked_text(formatted: Column, mask: Column) -> Column:
    """All text under the loss mask, unescaped and on end."""
    return F.array_join(F.transform(mask, lambda m: unescape(
        F.substr(formatted, (m["start"] + 1).cast("int"), (m["end"] - m["start"]).cast("int")))), "")


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Format text conversations (conv_id, turn, role, text) and digest what the result reads back as."""
    formatted = format_conversations(messages.withColumn("parts", text_part(F.col("text"))))
    turns = read_turns(F.col("formatted"))
    read = formatted.select("*", turns.alias("turns"), masked_text(F.col("formatted"), F.col("loss_mask")).alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"), "attachment_tokens")
