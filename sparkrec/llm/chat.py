"""Format conversations with typed content parts as training text with a loss mask.

A turn's content is a list of parts: text, image, audio or document. Parts are visited in
order and flattened: text is kept, anything else becomes a placeholder, with its reference
and token count recorded as an attachment in the same order. Turns are marked with control strings.
The same strings inside a text are escaped, so the formatted text can always be read back.
Everything is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: A content part; ``text`` for text parts, ``uri`` and ``tokens`` for all others.
PART = "struct<type:string,text:string,uri:string,tokens:bigint>"


def escape(text: Column) -> Column:
    """Make ``<|`` harmless: one backslash more between its two signs."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """A role fills one line: its line breaks are written as ``%0A`` and per cent signs as ``%25``."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def text_parts(text: Column) -> Column:
    """Content of one text part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("uri"), F.lit(None).cast("bigint").alias("tokens")))


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, loss_spans, attachments, attachment_tokens``.

    ``turns`` has ``conv_id, turn, role`` and ``content``, an array of ``PART``; other columns
    are ignored. Turns follow ``turn``; equal numbers follow role and content, null ones come
    first, and repeated rows stay repeated. Null roles, texts and contents count as empty.

    ``loss_spans`` holds ``begin`` and ``length``, in code points of ``formatted``, of each
    assistant turn's content. ``attachments`` lists ``turn, type, uri, tokens`` in order of the
    placeholders. A conversation is one text, so one task builds it.
    """
    content = F.coalesce("content", F.array().cast(f"array<{PART}>"))

    def is_text(part: Column) -> Column:
        return F.coalesce(part["type"], F.lit("text")) == "text"

    # Texts side by side are escaped as one, since a control string may be cut between them.
    nothing = F.lit("")
    visited = F.aggregate(
        content,
        F.struct(nothing.alias("done"), nothing.alias("text")),
        lambda s, p: F.when(is_text(p), F.struct(s["done"].alias("done"), F.concat(s["text"], F.coalesce(p["text"], nothing)).alias("text"))).otherwise(
            F.struct(
                F.concat(s["done"], escape(s["text"]), F.lit("<|"), escape(F.coalesce(p["type"], nothing)), F.lit("|>")).alias("done"),
                nothing.alias("text"),
            )
        ),
        lambda s: F.concat(s["done"], escape(s["text"])),
    )
    attached = F.transform(
        F.filter(content, lambda p: ~is_text(p)),
        lambda p: F.struct(F.col("turn").alias("turn"), p["type"].alias("type"), p["uri"].alias("uri"), F.coalesce(p["tokens"], F.lit(0)).alias("tokens")),
    )
    marked = turns.select(
        "conv_id",
        F.struct(
            F.col("turn").cast("long").alias("turn"),
            F.coalesce("role", F.lit("")).alias("role"),
            visited.alias("body"),
            attached.alias("attached"),
        ).alias("t"),
    )
    ordered = marked.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("ts"))
    pieces = ordered.select(
        "conv_id",
        "ts",
        F.transform("ts", lambda t: F.concat(F.lit(START), _escape_role(t["role"]), F.lit("\n"))).alias("heads"),
    )
    # Where a turn begins is the length of all before it; summed once, turn by turn.
    tail = len(END) + 1
    zero = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<begin:bigint,length:bigint>>").alias("spans"))
    spans = F.aggregate(
        F.arrays_zip("ts", "heads"),
        zero,
        lambda s, x: F.struct(
            (s["at"] + F.length(x["heads"]) + F.length(x["ts"]["body"]) + tail).alias("at"),
            F.when(
                x["ts"]["role"] == "assistant",
                F.concat(
                    s["spans"],
                    F.array(F.struct((s["at"] + F.length(x["heads"])).alias("begin"), F.length(x["ts"]["body"]).cast("long").alias("length"))),
                ),
            )
            .otherwise(s["spans"])
            .alias("spans"),
        ),
        lambda s: s["spans"],
    )
    attachments = F.flatten(F.transform("ts", lambda t: t["attached"]))
    return pieces.select(
        "conv_id",
        F.array_join(F.zip_with("heads", "ts", lambda h, t: F.concat(h, t["body"], F.lit(END + "\n"))), "").alias("formatted"),
        spans.alias("loss_spans"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``, unescaped."""
    turns = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda _, i: i > 0)

    def body(turn: Column) -> Column:
        return F.substring_index(turn, END, 1)

    def role(turn: Column) -> Column:
        return F.substring_index(body(turn), "\n", 1)

    return F.transform(
        turns,
        lambda t: F.struct(
            _unescape_role(role(t)).alias("role"),
            unescape(F.substr(body(t), F.length(role(t)) + 2)).alias("text"),
        ),
    )


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(
        F.transform(spans, lambda s: unescape(F.substr(formatted, s["begin"].cast("int") + 1, s["length"].cast("int")))), ""
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format plain-text turns and describe each conversation from the formatted text alone.

    ``turns`` has ``conv_id, turn, role, text``. Returns ``conv_id, n_turns, turns_sha256`` (of
    role, line break, text, line break for each turn), ``loss_chars, loss_sha256`` (of the text
    under the loss mask) and ``formatted_chars``.
    """
    chats = format_chats(turns.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("content")))
    back = read_turns(F.col("formatted"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (
        chats.withColumns({"turns": back, "loss": read_loss_text(F.col("formatted"), F.col("loss_spans"))})
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(said, 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
