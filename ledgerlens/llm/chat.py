"""Chat examples for fine-tuning: one example for each assistant reply.

A turn is written as ``### role: text</turn>`` and a line end. The marks are
escaped inside roles and texts, and the escape can be undone exactly. Every
assistant turn makes an example with all turns before it as context; only the
characters of that reply are trained on. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "### ", "</turn>"
#: Text that is written as something else inside a turn, in the order of escaping.
ESCAPES = (("\\", "\\b"), ("###", "\\h"), (CLOSE, "\\t"))
#: A role must not hold the mark that ends it either.
ROLE_ESCAPES = (*ESCAPES, (":", "\\c"))


def _escape(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    for plain, escaped in escapes:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def _unescape(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    for plain, escaped in reversed(escapes):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def prefix_examples(turns: DataFrame, target_role: str = "assistant") -> DataFrame:
    """One row per reply: (conv_id, example, text, loss_start, loss_end).

    ``turns`` has (conv_id, turn, role, text); other columns are ignored. The
    text runs from the first turn to the reply, and the loss span covers the
    reply's escaped text in characters, end exclusive. Examples count from 1.
    If turns follow the last reply, or there is none, one more row holds the
    whole conversation without a loss span, so no turn is lost.

    Null roles and texts count as empty. Turns with equal numbers are ordered
    by role and text, those without a number come first. Rows with a null
    conv_id form one conversation. A conversation is one text, so it must fit
    into a row.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    written = F.concat(F.lit(OPEN), _escape(role, ROLE_ESCAPES), F.lit(": "), _escape(text, ESCAPES), F.lit(f"{CLOSE}\n"))
    rows = turns.select("conv_id", F.struct(
        F.col("turn"), role.alias("role"), text.alias("text"), written.alias("written"),
        F.length(written).alias("length"), F.length(_escape(text, ESCAPES)).alias("reply")).alias("t"))
    whole = (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
             .withColumn("formatted", F.array_join("turns.written", "")))
    # Each turn's end in the whole text; a reply's text ends before the closing mark.
    ends = F.aggregate("turns", F.array().cast("array<struct<role:string,reply:int,end:int>>"), lambda done, t: F.concat(
        done, F.array(F.struct(t["role"].alias("role"), t["reply"].alias("reply"),
                               (t["length"] + F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0))).alias("end")))))
    replies = F.filter("ends", lambda e: e["role"] == target_role)
    marked = F.transform(replies, lambda e: F.struct(
        e["end"].alias("end"), (e["end"] - len(CLOSE) - 1 - e["reply"]).alias("loss_start"), (e["end"] - len(CLOSE) - 1).alias("loss_end")))
    rest = F.when(F.element_at("ends", -1)["role"] != target_role, F.array(F.struct(
        F.element_at("ends", -1)["end"].alias("end"), F.lit(None).cast("int").alias("loss_start"), F.lit(None).cast("int").alias("loss_end"))))
    spans = F.concat(marked, F.coalesce(rest, F.slice(marked, 1, 0)))
    return (whole.select("conv_id", "formatted", ends.alias("ends"))
            .select("conv_id", "formatted", F.posexplode(spans).alias("place", "span"))
            .select("conv_id", (F.col("place") + 1).alias("example"), F.substr("formatted", F.lit(1), "span.end").alias("text"),
                    "span.loss_start", "span.loss_end"))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Read examples back and sum up each conversation, to compare with its source.

    Returns conv_id, n_turns, turns_sha256 (role, line end, text, line end of
    each turn), loss_chars and loss_sha256 (all trained text, unescaped, in
    order), formatted_chars (of the whole conversation) and examples.
    """
    loss = _unescape(F.substr("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")), ESCAPES)
    whole = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"), F.count(F.lit(1)).alias("examples"),
        F.sort_array(F.collect_list(F.when(F.col("loss_start").isNotNull(), F.struct("example", loss.alias("loss"))))).alias("replies"))
    turns = F.slice(F.split("text", f"{CLOSE}\n", -1), F.lit(1), F.size(F.split("text", f"{CLOSE}\n", -1)) - 1)

    read = F.transform("turns", lambda t: F.concat(
        _unescape(F.substr(F.substring_index(t, ": ", 1), F.lit(len(OPEN) + 1)), ROLE_ESCAPES), F.lit("\n"),
        _unescape(F.substr(t, F.length(F.substring_index(t, ": ", 1)) + 3), ESCAPES), F.lit("\n")))
    return (whole.withColumn("turns", turns).withColumn("trained", F.array_join("replies.loss", ""))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(read, ""), 256).alias("turns_sha256"),
                    F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                    F.length("text").cast("long").alias("formatted_chars"), "examples"))
