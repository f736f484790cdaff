"""Finding credentials in texts: known forms, and random strings that a tokenizer gives away.

A byte-pair vocabulary packs words into few tokens, but random strings into many.
A string of letters and digits with few characters per token is therefore likely to
be a key, unless it is a digest or an identifier of a known form.
"""

from __future__ import annotations

import base64
import os
import re

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.batches import change_batches, map_texts

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_NAMES = ("passw", "secret", "token", "api")
ASSIGN_VALUE = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# Candidates for the token test: long runs that mix letters and digits.
MIXED = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")
# Lengths of MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512 in hexadecimal digits.
DIGEST = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128})")
# UUIDs; names of words and numbers, as in file names, slugs and constants; dates with times.
IDENTIFIER = re.compile(
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|(?:[A-Za-z]?[a-z]+|[A-Z]+|[0-9]+)(?:[-_/=+]+(?:[A-Za-z]?[a-z]+|[A-Z]+|[0-9]+))*[-_/=+]*"
    r"|[0-9]{4}-?[0-9]{2}-?[0-9]{2}T[0-9]{2,6}Z?")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MARK = "[secret]"
MAX_CHARS_PER_TOKEN = 2.0


def load_vocabulary(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def find_secrets(text: str | None, encoding: tiktoken.Encoding, max_chars_per_token: float) -> list[tuple]:
    """``(start, kind, end)`` of all spans, sorted, in code points; ``kind`` is a place in KINDS.

    Spans of one kind don't overlap. The token test adds only strings that no span of
    a known form touches.
    """
    if not text:
        return []
    spans = [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    lowered = text.lower()
    if any(name in lowered for name in ASSIGN_NAMES):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_VALUE]
    known = list(spans)
    for m in MIXED.finditer(text):
        if any(start < m.end() and m.start() < end for start, _, end in known):
            continue
        if DIGEST.fullmatch(m[0]) or IDENTIFIER.fullmatch(m[0]):
            continue
        if len(m[0]) < max_chars_per_token * len(encoding.encode_ordinary(m[0])):
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def redact(text: str | None, spans: list[tuple]) -> str | None:
    """The text with each stretch of overlapping spans replaced by one mark."""
    if not spans:
        return text
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], MARK]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def scan_secrets(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                 max_chars_per_token: float = MAX_CHARS_PER_TOKEN) -> DataFrame:
    """``id_col, spans`` for every row of ``docs``.

    ``spans`` is an array of ``kind, start, end`` (code points, end exclusive) by start,
    then by the order of KINDS; it is empty for null, empty and clean texts.
    ``vocabulary`` is the path of a rank file that every executor can open.
    """
    def start():
        encoding = load_vocabulary(vocabulary)

        def scan(texts):
            found = [find_secrets(t, encoding, max_chars_per_token) for t in texts]
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in f] for f in found]
            return [spans]

        return scan

    return map_texts(docs, id_col, text_col, "spans array<struct<kind:string,start:long,end:long>>", start)


def redact_secrets(docs: DataFrame, vocabulary: str, text_col: str = "text",
                   max_chars_per_token: float = MAX_CHARS_PER_TOKEN) -> DataFrame:
    """``docs`` with a mark in place of each credential in its texts; all else stays as it is."""
    def start():
        encoding = load_vocabulary(vocabulary)

        def clean(batch, at, texts):
            cleaned = [redact(t, find_secrets(t, encoding, max_chars_per_token)) for t in texts]
            return batch.set_column(at, batch.schema.field(at), pa.array(cleaned, batch.schema.field(at).type))

        return clean

    return change_batches(docs, text_col, start)


def span_digests(scanned: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts of the known forms, a digest of their spans, and all spans as one string."""
    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"] != "random")
    return scanned.select(id_col, count("assign"), count("access"), count("hex"),
                          F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
