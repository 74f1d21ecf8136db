"""Conversations as one training text each, with a loss mask.

A turn's content is a list of typed parts. Text stays as it is; images, audio
and documents become placeholders in their place, and the conversation keeps a
list of what they refer to and how many tokens each will take once expanded.
Turns are marked by control strings. Text that looks like one is escaped, so
the output can always be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END, ROLE_BREAK = "<|im_start|>", "<|im_end|>", "<|nl|>"
#: Tokens that one unit of an attachment takes: an image's tiles, seconds of
#: audio, pages of a document.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 1024}

#: Private characters that mark placeholders until the text around them is escaped.
_MARK, _MARKED, _OPEN, _CLOSE = "\ue000", "\ue000\ue001", "\ue000\ue002", "\ue000\ue003"

PARTS = "array<struct<kind:string,text:string,reference:string,units:bigint>>"


def escape(text: Column) -> Column:
    """Put a backslash into ``<|``, and one more into what looks so escaped.
    Other text doesn't change."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def text_part(text: str) -> Column:
    """Content that is text alone."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.col(text).alias("text"), F.lit(None).cast(
        "string").alias("reference"), F.lit(None).cast("long").alias("units"))).cast(PARTS)


def flatten_parts(parts: str) -> Column:
    """The text of a turn: text parts escaped, others as placeholders such as
    ``<|image|>``, in order. Neighbouring text parts are escaped as one text, as a
    control string can be spread over them. A kind that is no plain lower-case word,
    or could be taken for a control string, has the placeholder ``<|other|>``."""
    def placeholder(kind: Column) -> Column:
        plain = kind.rlike("^[a-z]+$") & (F.concat(F.lit("<|"), kind, F.lit("|>")) != ROLE_BREAK)
        return F.concat(F.lit(_OPEN), F.when(plain, kind).otherwise("other"), F.lit(_CLOSE))

    joined = F.array_join(F.transform(parts, lambda p: F.when(
        F.coalesce(p["kind"], F.lit("text")) == "text", F.replace(F.coalesce(p["text"], F.lit("")), F.lit(_MARK), F.lit(_MARKED))
    ).otherwise(placeholder(p["kind"]))), "")
    whole = escape(F.coalesce(joined, F.lit("")))
    for mark, text in ((_OPEN, "<|"), (_CLOSE, "|>"), (_MARKED, _MARK)):
        whole = F.replace(whole, F.lit(mark), F.lit(text))
    return whole


def attachments(parts: str) -> Column:
    """Kind, reference and expanded token count of the parts that aren't text."""
    per_unit = F.create_map(*(F.lit(x) for item in TOKENS_PER_UNIT.items() for x in item))
    return F.coalesce(F.transform(
        F.filter(parts, lambda p: F.coalesce(p["kind"], F.lit("text")) != "text"),
        lambda p: F.struct(p["kind"].alias("kind"), p["reference"].alias("reference"), (
            F.coalesce(p["units"], F.lit(1)) * F.coalesce(per_unit[p["kind"]], F.lit(1))).cast("long").alias("tokens"))),
        F.array().cast("array<struct<kind:string,reference:string,tokens:bigint>>"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation: ``conv_id, formatted, loss, attachments``.

    ``turns`` has ``conv_id, turn, role, parts``; ``parts`` lists structs of
    kind, text, reference and units. Turns are ordered by ``turn``, and equal
    ones by role and content; repeated rows are repeated turns. ``loss`` lists
    where the assistant's content lies in ``formatted`` (start from 0, and
    length, in characters). Null roles, texts and part lists are empty. Other
    columns are ignored.
    """
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(ROLE_BREAK))
    head = F.concat(F.lit(TURN_START), role, F.lit("\n"))
    rows = turns.select("conv_id", "turn", "role", flatten_parts("parts").alias("content"), head.alias("head"),
                        attachments("parts").alias("attached"))
    marked = rows.withColumn("marked", F.concat("head", "content", F.lit(f"{TURN_END}\n")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content")
    placed = marked.select(
        "conv_id", "marked", "attached", F.row_number().over(order).alias("place"),
        F.when(F.col("role") == "assistant", F.struct(
            (F.sum(F.length("marked")).over(order.rowsBetween(Window.unboundedPreceding, 0))
             - F.length("marked") + F.length("head")).alias("start"),
            F.length("content").cast("long").alias("length"))).alias("loss"))
    whole = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(
        F.struct("place", "marked", "loss", "attached"))).alias("turns"))
    return whole.select(
        "conv_id", F.array_join(F.col("turns.marked"), "").alias("formatted"),
        F.filter(F.col("turns.loss"), lambda x: x.isNotNull()).alias("loss"),
        F.flatten(F.col("turns.attached")).alias("attachments"))


def read_turns(formatted: str) -> Column:
    """Roles and texts back from a formatted conversation; placeholders stay."""
    ends = F.split(formatted, r"<\|im_end\|>\n")
    return F.transform(F.slice(ends, 1, F.size(ends) - 1), lambda turn: F.struct(
        unescape(F.replace(F.substring_index(F.substr(turn, F.lit(len(TURN_START) + 1)), "\n", 1), F.lit(ROLE_BREAK),
                           F.lit("\n"))).alias("role"),
        unescape(F.substr(turn, F.locate("\n", turn) + 1)).alias("text")))


def read_loss(formatted: str, loss: str) -> Column:
    """The text under the loss mask, span after span."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substr(
        F.col(formatted), (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
