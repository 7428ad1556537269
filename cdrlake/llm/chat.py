"""Chat formatting of turns made of typed parts: text, images, audio and documents.

A visitor flattens the parts of a turn in order: text is escaped, any other
part leaves a placeholder. The placeholders of a conversation stand in the
order of its ``attachments``, which keep each part's reference and the number
of tokens that its placeholder expands to.

A formatted turn is ``start role separator body end``. Inside roles and texts,
control strings are broken by ``\\-`` and backslashes are doubled, so that the
original comes back exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = "array<struct<kind: string, text: string, ref: string, units: double>>"


@dataclass(frozen=True)
class Template:
    """Control strings, and tokens per unit: image tiles, seconds of audio, document pages."""

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"
    attachments: tuple[tuple[str, str, int], ...] = (
        ("image", "<|image|>", 256), ("audio", "<|audio|>", 25), ("document", "<|document|>", 1024))
    also_reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def reserved(self) -> list[str]:
        return [self.start, self.separator, self.end, *(x[1] for x in self.attachments), *self.also_reserved]


def escape(text: Column, template: Template) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for control in template.reserved():
        text = F.replace(text, F.lit(control), F.lit(f"{control[0]}\\-{control[1:]}"))
    return text


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(?:(\\)|-)", "$1")


def flatten_parts(parts: Column, template: Template) -> tuple[Column, Column]:
    """The body of a turn, and its attachments in the order of their placeholders.

    NULL text is empty. A part of an unknown kind counts as text. Neighbouring texts
    have a removable mark between them, so that no control string arises there.
    """
    def is_text(part: Column) -> Column:
        return part.isNotNull() & ~F.coalesce(part["kind"].isin(kinds), F.lit(False))

    def visit(part: Column, at: Column) -> Column:
        mark = F.when(is_text(F.get(parts, at - 1)), F.lit("\\-")).otherwise(F.lit(""))
        seen = F.concat(mark, escape(F.coalesce(part["text"], F.lit("")), template))
        for kind, placeholder, _ in template.attachments:
            seen = F.when(part["kind"] == kind, F.lit(placeholder)).otherwise(seen)
        return seen

    def tokens(part: Column) -> Column:
        rate = F.lit(0)
        for kind, _, each in template.attachments:
            rate = F.when(part["kind"] == kind, F.lit(each)).otherwise(rate)
        return F.ceil(F.greatest(F.coalesce(part["units"], F.lit(1.0)), F.lit(0.0)) * rate)

    kinds = [x[0] for x in template.attachments]
    parts = F.coalesce(parts, F.array().cast(PARTS))
    return (F.array_join(F.transform(parts, visit), ""),
            F.transform(F.filter(parts, lambda p: p["kind"].isin(kinds)),
                        lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"),
                                           tokens(p).alias("tokens"))))


def format_chat(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per ``conv_id`` from rows of conv_id, turn, role and parts; other columns are left out.

    ``loss_spans`` is the loss mask: turn number in the output, first character
    in that turn's string (from 1) and length, for each turn of the trained role.
    Turns are ordered by ``turn``, NULL first; equal ones by role and body, and
    repeated rows stay. A NULL role is empty.
    """
    body, attachments = flatten_parts(F.col("parts"), template)
    role = F.coalesce("role", F.lit(""))
    flat = turns.select("conv_id", "turn", role.alias("role"), body.alias("body"), attachments.alias("attachments"))
    head = F.concat(F.lit(template.start), escape(F.col("role"), template), F.lit(template.separator))
    flat = flat.select("conv_id", F.struct(
        "turn", "role", "body", head.alias("head"), "attachments").alias("t"))
    merged = flat.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    whole = F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(template.end)))
    spans = F.filter(
        F.transform("turns", lambda t, i: F.struct(
            (i + 1).alias("turn"), (F.length(t["head"]) + 1).alias("start"), F.length(t["body"]).alias("length"),
            (t["role"] == template.trained_role).alias("trained"))),
        lambda s: s["trained"])
    return merged.select(
        "conv_id", F.array_join(whole, "").alias("formatted"),
        F.transform(spans, lambda s: s.dropFields("trained")).alias("loss_spans"),
        F.flatten(F.transform("turns", lambda t: t["attachments"])).alias("attachments"))


def read_chat(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Parse ``formatted`` again: add ``turns`` (role, text) and ``loss_texts``, both unescaped."""
    pieces = F.split("formatted", re.escape(template.end))
    df = formatted.withColumn("__pieces", F.slice(pieces, F.lit(1), F.size(pieces) - 1))

    def parse(piece: Column) -> Column:
        at = F.instr(piece, template.separator)
        return F.struct(
            unescape(F.substring(piece, F.lit(len(template.start) + 1), at - 1 - len(template.start))).alias("role"),
            unescape(F.substring(piece, at + len(template.separator), F.length(piece))).alias("text"))

    return df.select(
        *formatted.columns, F.transform("__pieces", parse).alias("turns"),
        F.transform("loss_spans", lambda s: unescape(F.substring(
            F.element_at("__pieces", s["turn"]), s["start"], s["length"]))).alias("loss_texts"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain text turns (conv_id, turn, role, text) and digest what is read back from the output."""
    parts = F.array(F.struct(F.lit("text").alias("kind"), F.col("text").alias("text"),
                             F.lit(None).cast("string").alias("ref"), F.lit(None).cast("double").alias("units")))
    back = read_chat(format_chat(turns.select("conv_id", "turn", "role", parts.alias("parts"))))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    back = back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), said.alias("said"),
                       F.array_join("loss_texts", "").alias("loss"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
    return back.select("conv_id", "n_turns", F.sha2(F.col("said").cast("binary"), 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"),
                       F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
