"""The corpus manifest and the divergence of sources against brute force, and the main text of web pages.

All documents and pages here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from pluvio.llm.merkle_manifest import merkle_manifest, row_digest
from pluvio.llm.page_text import extract_text
from pluvio.llm.source_divergence import SUMS, USES, WHOLE, frequent_terms, source_divergence

LEAVES = "id long, source string, leaf string, delivered string, tree long, size int, digest string"
TEXTS = "doc_id long, text string, lang string, source string, part string, n int, documents int"
PAGES = "page_id long, url string, html string, text string, host string, wrapper string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree_root(nodes):
    """The root above ``nodes``, and the siblings of each on its way up."""
    paths, where = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(where):
            run = at - at % 3
            paths[i].append(("".join(nodes[run:at]), "".join(nodes[at + 1:run + 3])))
        nodes = [digest("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
        where = [at // 3 for at in where]
    return nodes[0], paths


def manifest(rows):
    sources = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, r[2])):
        sources[row[1]].append(row)
    trees = {source: tree_root([r[2] for r in found]) for source, found in sources.items()}
    root, tops = tree_root([subroot for subroot, _ in trees.values()])
    out = []
    for (source, (subroot, paths)), top in zip(trees.items(), tops, strict=True):
        for row, path in zip(sources[source], paths, strict=True):
            node = row[3]
            for before, after in path + top:
                node = digest(before + node + after)
            proof = digest("".join(b + a for b, a in path + top))
            out.append((row[0], row[2], subroot, root, proof, node, node == root))
    return out


def test_manifest_equals_trees_built_in_one_piece(spark):
    ids = random.Random(5).sample(range(10**6), 7300)
    sources = ["big"] * 4600 + [None, None, "", "é", "z"] + [f"site{i}" for i in range(2400)] + ["mid"] * 295
    rows = [(i, s, digest(str(i)), digest(str(i) if i % 3 else "lost"), 1, 1, "x") for i, s in zip(ids, sources, strict=True)]
    rows += [(None, "mid", digest("a"), digest("a"), 1, 1, "x"), (7_000_000, "mid", digest("b"), digest("b"), 1, 1, "x")] * 2
    got = merkle_manifest(spark.createDataFrame(rows, LEAVES).repartition(5))
    key = lambda r: (r[0] is None, r[0] or 0, r[4])
    assert sorted(map(tuple, got.collect()), key=key) == sorted(manifest(rows), key=key)


def test_manifest_of_few_rows(spark):
    assert merkle_manifest(spark.createDataFrame([], LEAVES)).count() == 0
    single = merkle_manifest(spark.createDataFrame([(1, None, "ab", "ab", 1, 1, "x")], LEAVES)).first()
    assert tuple(single) == (1, "ab", "ab", "ab", digest(""), "ab", True)


def test_row_digest_tells_null_from_empty(spark):
    rows = spark.createDataFrame([("é", None), ("", "-")], "a string, b string")
    assert [r[0] for r in rows.select(row_digest(F.col("a"), F.col("b"))).collect()] == [digest("2:é-"), digest("0:1:-")]


def divergence(rows, min_documents, top_terms):
    def ranked(items):
        ordered = sorted(items, key=lambda x: (-x[1], x[0].encode()))
        return [(item, value, i) for i, (item, value) in enumerate(ordered, 1)]

    def share(count, total):
        return 1 + 10**9 * (count + 1) // (total + len(kept))

    out = []
    texts = [(lang or "", source or "", re.findall(r"[a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
             for _, text, lang, source, *_ in rows]
    for lang in {t[0] for t in texts}:
        groups, held = defaultdict(Counter), Counter()
        for _, source, found in [t for t in texts if t[0] == lang]:
            groups[source].update(found)
            held.update(set(found))
        kept = [term for term, n in held.items() if n >= min_documents]
        totals = {s: sum(c[t] for t in kept) for s, c in groups.items()}
        p = {s: {t: share(c[t], totals[s]) for t in kept} for s, c in groups.items()}
        usual = {t: share(sum(c[t] for c in groups.values()), sum(totals.values())) for t in kept}
        for s in groups:
            pairs = [(o, sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept)) for o in groups if o != s]
            terms = [(t, (p[s][t] - usual[t]) ** 2 // usual[t]) for t in kept if groups[s][t] and p[s][t] > usual[t]]
            out += [(lang, s, "pair", *r) for r in ranked(pairs)]
            out += [(lang, s, "term", *r) for r in ranked(terms)[:top_terms]]
    return sorted(out)


def test_divergence_equals_brute_force(spark):
    rng = random.Random(8)
    words = [a + b for a in ("", "ka", "Kar", "日本", "é", "straß") for b in ("o", "dis", "DISTANCE", "語", " x")]
    texts = [" ".join(rng.choices(words, k=rng.choice([0, 3, 40]))) + rng.choice(["", ".", "'s 12"]) for _ in range(150)]
    rows = [(i, t, rng.choice(["en", "ja", None]), rng.choice(["web", "Web", "news", None, ""]), "p", 1, 1)
            for i, t in enumerate(texts)]
    rows += [(500, None, "xx", "a", "p", 1, 1), (501, "", "xx", "b", "p", 1, 1), (502, "once", "yy", None, "p", 1, 1)]
    rows += [(503, "many words " * 50_000, "en", "web", "p", 1, 1)] * 3
    docs = spark.createDataFrame(rows, TEXTS).repartition(4)
    for top_terms in (200, 5):
        assert sorted(map(tuple, source_divergence(docs, top_terms=top_terms).collect())) == divergence(rows, 3, top_terms)
    assert source_divergence(docs.limit(0)).count() == 0


def page(body, i):
    return (f"<html><head><title>Page {i}</title><style>p {{}}</style></head><body><div class='menu'><ul><li><a href='/'>Home</a>"
            f"<li><a href='/{i}'>Next</a></ul></div><div id=cookie-notice>We use cookies</div>{body}"
            "<footer>&copy; Example</footer><script>var a = '<p>no</p>';</script></body></html>")


def test_articles_without_their_surroundings(spark):
    hosts = {
        "plain.example": lambda i: (f"<div class=content><h1>Rain &amp; wind {i}</h1><p>First\n  line <b>bold</b>{i}.<p>Second &#8212; line."
                                    f"<div class='ad'>Buy</div><ul><li>One {i}<li>Two</ul></div><aside>See also</aside>"),
        "new.example": lambda i: (f"<main><article><h2>Rain &amp; wind {i}</h2><p>First line bold{i}.</p><p>Second — line.</p>"
                                  f"<p>One {i}</p><p>Two</p></article><section class=comments><p>Nice!</p></section></main>"),
    }
    rows = [(100 * h + i, f"https://{host}/{i}", page(body(i), i), "t", "h", "w")
            for h, (host, body) in enumerate(hosts.items()) for i in range(6)]
    long = "word " * 200_000
    odd = [(900, None, None, "t", "h", "w"), (901, "not an address", "", "t", "h", "w"), (902, "https://x.example", "<<p", "t", "h", "w"),
           (903, "https://long.example/", f"<article><p>{long}</p></article>", "t", "h", "w")]
    got = extract_text(spark.createDataFrame(rows + rows[:1] + odd, PAGES).repartition(3)).collect()
    assert len(got) == len(rows) + 1 + len(odd)
    found = {r["page_id"]: r["text"] for r in got}
    for page_id, *_ in rows:
        i = page_id % 100
        assert found[page_id] == f"Rain & wind {i}\nFirst line bold{i}.\nSecond — line.\nOne {i}\nTwo"
    assert found[900] == found[901] == "" and found[903] == long.strip()
    assert all(r["n_chars"] == len(r["text"]) for r in got)
    assert extract_text(spark.createDataFrame([], PAGES)).count() == 0


def test_occurrences_are_looked_up_without_sorting_them(spark):
    rows = [("en", None, level, part, 2) for level, part in ((3, b"rai"), (6, b"rain"), (WHOLE, b"rain"))]
    rows += [("en", "web", USES, b"rain", 5), ("en", "web", USES, b"once", 1)]
    sums = spark.createDataFrame(rows, ", ".join(f"{n} {t}" for n, t in zip(SUMS, ("string", "string", "int", "binary", "long"), strict=True)))
    found = frequent_terms(sums, 2)
    assert [(r["lang"], r["source"], bytes(r["part"]), r["n"]) for r in found.collect()] == [("en", "web", b"rain", 5)]
    assert "ShuffledHashJoin" in found._jdf.queryExecution().executedPlan().toString()
