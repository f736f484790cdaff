"""Counting the tokens of texts exactly, however long they are.

A huge text is encoded in overlapping chunks. Byte-pair encodings have a local
proof: a sequence of tokens is the encoding of its text if each pair of neighbours
is what the encoder makes of that pair. So where two chunks show the same two
neighbouring tokens at the same place, the boundary between them is stable and the
chunks can be spliced there. If an overlap shows no such place, it is widened.
"""

from __future__ import annotations

import sentencepiece
from pyspark.sql import DataFrame

from pluvio.llm.batches import map_texts

CHUNK = 1 << 16
OVERLAP = 1 << 9


def count_tokens(text: str, encoder: sentencepiece.SentencePieceProcessor, chunk: int = CHUNK,
                 overlap: int = OVERLAP) -> int:
    """Tokens of ``text``, encoding at most ``chunk`` characters at a time while overlaps agree."""
    if len(text) <= chunk:
        return len(encoder.encode(text))
    total, start, begin = 0, 0, -1  # begin: the boundary from which tokens of this chunk count
    end = chunk
    pieces = _places(text, start, end, encoder)
    while end < len(text):
        width = overlap
        while True:
            next_start = max(start + 1, end - width)
            next_end = min(len(text), next_start + max(chunk, 2 * width))
            following = _places(text, next_start, next_end, encoder)
            place = _stable_boundary(pieces, following, max(begin, next_start))
            if place is not None:
                break
            if next_start == start + 1:  # nothing in common with the whole chunk: take both as one
                next_start, next_end = start, min(len(text), end + chunk)
                following, place = _places(text, start, next_end, encoder), begin
                break
            width *= 2
        total += sum(1 for at, _ in pieces if begin <= at < place)
        pieces, start, end, begin = following, next_start, next_end, place
    return total + sum(1 for at, _ in pieces if at >= begin)


def _places(text: str, start: int, end: int, encoder) -> list[tuple[int, int]]:
    """``(place in the text, token)`` of a chunk. The first token of a text may be the space that the encoder
    puts before it, so it gets a place of its own."""
    found = encoder.encode(text[start:end], return_type="offset_mapping")
    places = [start + at for at, _ in found["offsets"]]
    return list(zip([-1, *places[1:]] if start == 0 else places, found["ids"], strict=True))


def _stable_boundary(left: list, right: list, after: int) -> int | None:
    """The first boundary beyond ``after`` with the same token on either side in both chunks."""
    def neighbours(pieces):
        return {b[0]: (a, b[1]) for a, b in zip(pieces, pieces[1:]) if a[0] < b[0]}

    # The outermost tokens of a chunk depend on where it was cut.
    known = neighbours([p for p in left if p[0] >= after][:-1])
    shared = [at for at, pair in neighbours(right[1:]).items() if known.get(at) == pair]
    return min(shared, default=None)


def token_counts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_bytes, n_tokens`` of every row: UTF-8 bytes, and tokens without added ones.

    ``vocabulary`` is the path of a SentencePiece byte-pair model that every executor
    can open. Null counts as empty: 0 bytes and 0 tokens.
    """
    def start():
        encoder = sentencepiece.SentencePieceProcessor(model_file=vocabulary)

        def count(texts):
            texts = [t or "" for t in texts]
            short = iter(encoder.encode([t for t in texts if len(t) <= CHUNK], num_threads=1))
            tokens = [len(next(short)) if len(t) <= CHUNK else count_tokens(t, encoder) for t in texts]
            return [[len(t.encode()) for t in texts], tokens]

        return count

    return map_texts(docs, id_col, text_col, "n_bytes long, n_tokens long", start)
