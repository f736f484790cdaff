"""Formatting conversations of typed content parts as training text.

A turn has a role and an ordered list of parts: text, image, audio or document. The
visitor flattens the parts into one string with a placeholder for each attachment,
and records what each placeholder stands for and how many tokens it expands to.
Control strings inside texts and roles are escaped, so the turns can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|body|>", "</s>"
PART_TYPE = "array<struct<kind:string,text:string,ref:string,units:long>>"
# Tokens that a model spends on one unit of an attachment: an image tile, a second of audio, a page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 768}
# Control strings of this template and of common chat templates. A backslash goes after the
# first characters, so an escaped text contains none of them.
BROKEN_UP = {"<|": "<\\|", "</s>": "<\\/s>", "[INST]": "[\\INST]", "[/INST]": "[\\/INST]"}


def escape(text: Column) -> Column:
    """``text`` without control strings; null becomes empty."""
    out = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    for control, broken in BROKEN_UP.items():
        out = F.replace(out, F.lit(control), F.lit(broken))
    return out


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def text_part(text: Column) -> Column:
    """The parts of a turn that is one text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("long").alias("units"))).cast(PART_TYPE)


def _part_text(part: Column) -> Column:
    return F.when(part["kind"] == "text", escape(part["text"])).otherwise(
        F.concat(F.lit("<|"), escape(part["kind"]), F.lit("|>")))


def _attachment(part: Column) -> Column:
    rate = F.lit(0)
    for kind, tokens in UNIT_TOKENS.items():
        rate = F.when(part["kind"] == kind, F.lit(tokens)).otherwise(rate)
    return F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"),
                    (F.coalesce(part["units"], F.lit(1)) * rate).cast("long").alias("tokens"))


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         parts_col: str = "parts", learned_role: str = "assistant") -> DataFrame:
    """``id_col, formatted, segments, attachments``: one row per conversation.

    ``parts_col`` holds an array of PART_TYPE. ``segments`` is an array of ``piece,
    learned``: the pieces joined give ``formatted``, and training learns from those
    marked, which are the contents of ``learned_role``. ``attachments`` lists ``kind,
    ref, tokens`` in the order of the placeholders.

    Turns are ordered by ``turn_col`` (null first), equal ones by role and content;
    repeated rows are repeated turns. Null roles, texts and parts count as empty, an
    attachment of unknown kind as 0 tokens, without units as one unit. Rows with a null
    id form one conversation. An empty table gives an empty result.
    """
    parts = F.coalesce(F.col(parts_col), F.array().cast(PART_TYPE))
    known = F.transform(parts, lambda p: F.struct(
        F.coalesce(p["kind"], F.lit("text")).alias("kind"), p["text"].alias("text"), p["ref"].alias("ref"),
        p["units"].alias("units")))
    attached = F.transform(F.filter(known, lambda p: p["kind"] != "text"), _attachment)
    role = F.coalesce(F.col(role_col), F.lit(""))
    rows = turns.select(
        F.col(id_col).alias("id"),
        F.struct(F.col(turn_col).alias("turn"), role.alias("role"),
                 F.array_join(F.transform(known, _part_text), "").alias("content"), attached.alias("attached"),
                 ).alias("turn"))
    ordered = rows.groupBy("id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))

    def pieces(turn):
        def piece(text, learned):
            return F.struct(text.alias("piece"), learned.alias("learned"))

        return F.array(piece(F.concat(F.lit(TURN), escape(turn["role"]), F.lit(BODY)), F.lit(False)),
                       piece(turn["content"], turn["role"] == learned_role), piece(F.lit(END), F.lit(False)))

    segments = F.flatten(F.transform("turns", pieces))
    return (
        ordered.select("id", segments.alias("segments"),
                       F.flatten(F.transform("turns", lambda t: t["attached"])).alias("attachments"))
        .select(F.col("id").alias(id_col), F.array_join(F.col("segments.piece"), "").alias("formatted"),
                "segments", "attachments")
    )


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted text: an array of ``role, text`` (placeholders stay as they are)."""
    marked = F.filter(F.split(formatted, END), lambda t: t != "")
    return F.transform(marked, lambda t: F.struct(
        unescape(F.substring_index(F.substr(t, F.lit(len(TURN) + 1)), BODY, 1)).alias("role"),
        unescape(F.substr(t, F.instr(t, BODY) + len(BODY))).alias("text")))


def conversation_digests(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Digests of the turns and of the learned text of each conversation, read back from its formatted text."""
    turns = read_turns(F.col("formatted"))
    learned = unescape(F.array_join(F.transform(F.filter("segments", lambda s: s["learned"]), lambda s: s["piece"]), ""))
    rows = formatted.select(id_col, "formatted", turns.alias("turns"), learned.alias("learned"))
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rows.select(
        id_col, F.size("turns").cast("long").alias("n_turns"), F.sha2(joined, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
