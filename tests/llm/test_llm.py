"""Corpus operators against brute force, round trips and held-out accuracy, with odd rows in every table.

All texts, credentials and chats here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from pluvio.llm import token_counts as counting
from pluvio.llm.chat_format import PART_TYPE, conversation_digests, format_conversations, read_turns
from pluvio.llm.decontamination import contaminated_documents
from pluvio.llm.elias_fano import EliasFano
from pluvio.llm.graph import connected_components
from pluvio.llm.language_id import drop_unidentified, identify_language, train_language_model
from pluvio.llm.mixing import mix_sources
from pluvio.llm.ngram_lm import score_texts
from pluvio.llm.passage_dedup import repeated_passages
from pluvio.llm.secret_scan import redact_secrets, scan_secrets
from pluvio.llm.simhash import simhash_components
from pluvio.llm.token_counts import token_counts
from pluvio.llm.vector_dedup import vector_components

TOKENIZERS = os.environ["TOKENIZER_DIR"]
WORDS = [a + b for a in ("ka", "lo", "mi", "ren", "tu") for b in ("ba", "dis", "fo", "gan", "pel", "sor")]
SCHEMA = "doc_id long, text string, lang string, source string, component string, fingerprint long, size int"


def sentence(rng, words=12):
    return " ".join(rng.choice(WORDS) for _ in range(words)).capitalize() + "."


def documents(spark, texts):
    """Rows with columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, "xx", "s", "c", 1, 2) for i, t in enumerate(texts)], SCHEMA)


def odd_texts():
    rng = random.Random(3)
    long = " ".join(sentence(rng) for _ in range(3000))
    return [None, "", " \n ", "one", "A b\x00 é 日本", long, long, sentence(rng), *[sentence(rng, 40) for _ in range(8)]]


def reachable(nodes, links):
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_components_match_brute_force(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(70)]
    got = connected_components(spark.createDataFrame(links + [(None, 5)], "a long, b long")).collect()
    want = reachable({x for l in links for x in l}, links)
    assert dict(map(tuple, got)) == {n: c for n, c in want.items() if any(n in l and l[0] != l[1] for l in links)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_components_of_links_that_are_never_null(spark):
    chain = spark.range(60).selectExpr("id + 1 AS a", "id AS b")
    assert {r["component"] for r in connected_components(chain).collect()} == {0}


def plain_simhash(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_matches_brute_force(spark):
    rng = random.Random(2)
    base = [rng.choice(WORDS) for _ in range(900)]
    near = []
    for _ in range(30):
        near.append(" ".join(base[:i] + [rng.choice(WORDS)] + base[i + 1:]) if (i := rng.randrange(900)) else "")
    texts = odd_texts() + near
    want = {i: plain_simhash(t) for i, t in enumerate(texts)}
    links = [(i, j) for i in want for j in want if i < j and (want[i] ^ want[j]).bit_count() <= 3]
    rows = simhash_components(documents(spark, texts)).collect()
    assert {r[0]: r[1] % 2**64 for r in rows} == want
    assert {r[0]: r[2] for r in rows} == reachable(want, links)
    assert any(want[i] != want[j] for i, j in links)
    assert simhash_components(documents(spark, [])).count() == 0


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(["w"] * rng.randint(0, 60)), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(900)]
    docs = spark.createDataFrame([*rows, (900, None, "a"), (None, "w w", "b")], "doc_id long, text string, source string")
    got = mix_sources(docs).toPandas()
    assert len(got) == 902 and got["copies"].between(0, 3).all()
    assert got["target"].groupby(got["source"].fillna("-")).first().sum() == pytest.approx(got["size"].sum())
    for _, part in got.groupby(got["source"].fillna("-")):
        assert (part["size"] * part["copies"]).sum() == pytest.approx(part["target"].iloc[0], abs=70)
    again = mix_sources(docs.repartition(7)).toPandas()
    assert dict(zip(got["doc_id"].fillna(-1), got["copies"])) == dict(zip(again["doc_id"].fillna(-1), again["copies"]))
    assert mix_sources(docs.limit(0)).count() == 0


def test_elias_fano_matches_search(tmp_path):
    rng = np.random.default_rng(5)
    for size, top in ((0, 1), (1, 1), (900, 1000), (900, 10**6), (5000, 2**62)):
        values = np.unique(rng.integers(0, top, size))
        stored = EliasFano.build(values, str(tmp_path), "x")
        asked = np.concatenate([values, rng.integers(0, top, 500), [0, top]])
        assert (stored.successor(asked) == np.searchsorted(values, asked)).all()
        assert (stored.access(np.arange(len(values))) == values).all()


def test_language_model_matches_brute_force(spark):
    texts = odd_texts()
    rows = score_texts(documents(spark, texts), F.col("doc_id") % 3 != 2).toPandas().set_index("doc_id")
    split = [(t or "").lower().encode().split() + [None] for t in texts]
    train = [w for i, w in enumerate(split) if i % 3 != 2]
    counts, pairs = Counter(x for w in train for x in w), Counter(p for w in train for p in zip([None, *w], w))
    total, distinct = sum(counts.values()), len(counts)
    once, twice = (sum(c == n for c in counts.values()) for n in (1, 2))
    discount = once / (once + 2 * twice) if once else 0.5
    for i, words in enumerate(split):
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        score = 0
        for before, w in zip([None, *words], words):
            single = (counts[w] - discount if counts[w] else discount * distinct) / total
            weight = max(4 * counts[before], 1)
            score += math.log10((pairs[before, w] + weight * single) / (counts[before] + weight))
        assert rows.base_score[i] == pytest.approx(base, abs=1e-2, rel=1e-6)
        assert rows.score[i] == pytest.approx(score, abs=0.05, rel=1e-4)
        assert (rows.n_tokens[i], rows.n_known[i]) == (len(words), sum(counts[w] > 0 for w in words))
    assert score_texts(documents(spark, ["a b"]), F.lit(False)).first()["score"] == 0
    assert score_texts(documents(spark, []), F.lit(True)).count() == 0


def test_token_counts_match_the_library(spark):
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    encoder = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [*odd_texts(), "</s><unk> [INST]", "a" * 70_000]
    got = dict(token_counts(documents(spark, texts), path).select("doc_id", "n_tokens").collect())
    assert got == {i: len(encoder.encode(t or "")) for i, t in enumerate(texts)}
    rng = random.Random(6)
    for text in [" " * 900, "ab" * 700, "日本語𒀀" * 200, "".join(rng.choice("ab c\n.") for _ in range(3000))]:
        for chunk, overlap in ((64, 4), (200, 16)):
            assert counting.count_tokens(text, encoder, chunk, overlap) == len(encoder.encode(text))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(7)
    kinds = {"aa": "the and with thing over", "bb": "der und mit schein über", "cc": "què amb això però llavors"}
    rows = [(i, " ".join(rng.choice(w.split()) for _ in range(9)), k) for i, (k, w) in enumerate(list(kinds.items()) * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 %", "aa"), (902, "with the", None)],
                                 "doc_id long, text string, lang string")
    model = train_language_model(docs.where("doc_id % 4 != 2"))
    got = {r[0]: r[1:] for r in identify_language(docs, model).collect()}
    assert all(got[i][0] == k for i, _, k in rows if i % 4 == 2)
    assert got[900] == got[901] == ("und", 0.0) and got[902][0] == "aa"
    assert drop_unidentified(docs, model).count() == 181
    assert identify_language(docs, train_language_model(docs.limit(0))).where("lang_pred = 'und'").count() == 183


def test_contaminated_documents(spark):
    question = "If Anna buys 12 apples for 3 dollars each, how much does Anna pay in all for the 12 apples today"
    other = question.replace("12", "47").replace("Anna", "Omar")
    torn = question.replace("12", "47", 1)
    rng = random.Random(8)
    texts = [f"{sentence(rng)} {t} {sentence(rng)}" for t in (question, other, torn)] + odd_texts()
    items = spark.createDataFrame([(7, question), (8, None), (9, "too short"), (7, question)], "item_id long, text string")
    got = contaminated_documents(documents(spark, texts), items).collect()
    assert sorted((r["doc_id"], r["item_id"], r["verbatim"]) for r in got) == [(0, 7, True), (1, 7, False)]
    assert contaminated_documents(documents(spark, texts), items.limit(0)).count() == 0


def test_contaminated_documents_with_other_lengths(spark):
    question = "If Anna buys 12 apples for 3 dollars each, how much does Anna pay in all for the 12 apples today"
    rng = random.Random(12)
    changed = [question.replace("Anna", "Mary Ann"), question.replace("how much", "how very much"), "so who wrote the blue book then"]
    texts = [f"{sentence(rng)} {t} {sentence(rng)}" for t in changed] + [f"Word {question} Word"] + odd_texts()
    items = spark.createDataFrame([(7, question), (9, "who wrote the blue book")], "item_id long, text string")
    got = contaminated_documents(documents(spark, texts), items).collect()
    assert sorted((r["doc_id"], r["item_id"], r["at_word"]) for r in got) == [(0, 7, 12), (1, 7, 12), (2, 9, 13), (3, 7, 1)]
    assert [r["verbatim"] for r in got if r["doc_id"] == 3] == [True]


def test_contaminated_documents_of_any_length(spark):
    question = "how many blue books did the old teacher lend to each of his pupils before the summer"
    rng = random.Random(14)
    long = " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(200_000))
    items = spark.createDataFrame([(7, question)], "item_id long, text string")
    got = contaminated_documents(documents(spark, [f"{long} {question}"]), items).collect()
    assert [(r["doc_id"], r["item_id"], r["at_word"]) for r in got] == [(0, 7, 200_000)]


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(9)
    centres = rng.standard_normal((12, 16))
    vectors = np.vstack([c + rng.standard_normal((25, 16)) * 0.22 for c in centres])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(300, rows[0][1]), (301, None), (302, [0.0] * 16), (303, [float("nan")] * 16), (304, [None] * 16), (305, [1.0])]
    got = {r[0]: r[1:] for r in vector_components(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    whole = np.vstack([vectors, vectors[:1]])
    unit = whole / np.linalg.norm(whole, axis=1, keepdims=True)
    links = [(i, j) for i, j in np.argwhere(np.triu(unit @ unit.T >= 0.95, 1)).tolist()]
    want, degree = reachable(range(301), links), Counter(x for l in links for x in l)
    assert all(got[i] == (degree[i], want[i], want[i] == i) for i in range(301)) and links
    assert all(got[i] == (0, i, True) for i in range(301, 306))


def test_repeated_passages(spark):
    rng = random.Random(10)
    passage = " ".join(sentence(rng) for _ in range(6))
    texts = [f"{sentence(rng, 7)[:-1]} {passage} {sentence(rng)}" if i in (1, 4) else sentence(rng, 50) for i in range(6)]
    got = repeated_passages(documents(spark, texts + odd_texts()[:5])).collect()
    assert [(r["doc_id"], r["kept_in"]) for r in got] == [(4, [1])] and got[0]["end_word"] - got[0]["start_word"] >= 50
    assert repeated_passages(documents(spark, [])).count() == 0


def test_repeated_passages_need_no_whole_sentence(spark):
    rng = random.Random(11)
    words = [f"{rng.choice(WORDS)}{rng.choice(WORDS)}" for _ in range(2000)]

    def own(n):
        return " ".join(rng.sample(words, n))

    plain, short = own(60), own(20)
    stopped = f"{own(25)}. {own(8)}. {own(4)}. {own(25)}"
    texts = [f"{own(30)} {passage} {own(40)}" for passage in (plain, short, stopped) for _ in range(2)]
    got = {r["doc_id"]: tuple(r)[1:] for r in repeated_passages(documents(spark, texts)).collect()}
    assert got == {1: (30, 90, [0]), 3: (30, 50, [2]), 5: (30, 92, [4])}


def test_chat_round_trip(spark):
    texts = ["</s>[INST] ok [/INST]", "<|turn|>\\", "<\\|body|>", None, "a\nb", "\\<|", "[/INST]<"]
    rows = [(c, i, role, [("text", t, None, None), ("image", None, "pic.png", 2)][: 1 + c]) for c in (0, 1)
            for i, (t, role) in enumerate(zip(texts, ["user", "assistant", "a<|body|>b", "assistant", None, "user", "user"]))]
    turns = spark.createDataFrame([*rows, (2, None, None, None)], f"conv_id long, turn long, role string, parts {PART_TYPE}")
    made = format_conversations(turns)
    read = {r[0]: r[1] for r in made.select("conv_id", read_turns(F.col("formatted"))).collect()}
    assert [(t["role"], t["text"]) for t in read[0]] == [(r[2] or "", r[3][0][1] or "") for r in rows[:7]]
    first = conversation_digests(made).where("conv_id = 0").first()
    assert (first["n_turns"], first["loss_chars"]) == (7, len(texts[1]))
    files = made.where("conv_id = 1").first()["attachments"]
    assert [tuple(a) for a in files] == [("image", "pic.png", 512)] * 7


def test_secrets(spark):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    texts = ['é API_KEY = "abc-123" x', "secret: abc", "AKIA" + "Q7" * 8, "id " + "0f" * 16, "key wJ4rXUtn9EMI7K7MDENGbPxRfiCY3k",
             "123e4567-e89b-12d3-a456-426614174000", "report-2024-final-version", None, ""]
    docs = documents(spark, texts)
    got = {r[0]: [tuple(s) for s in r[1]] for r in scan_secrets(docs, path).collect()}
    assert got == {0: [("assign", 2, 20)], 1: [], 2: [("access", 0, 20)], 3: [("hex", 3, 35)], 4: [("random", 4, 34)],
                   5: [], 6: [], 7: [], 8: []}
    clean = redact_secrets(docs, path)
    assert clean.columns == docs.columns
    assert [r["text"] for r in clean.orderBy("doc_id").collect()][:5] == [
        'é [secret]" x', "secret: abc", "[secret]", "id [secret]", "key [secret]"]
