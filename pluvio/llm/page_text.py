"""The main text of web pages, by wrappers learned from the pages of each host.

A wrapper is a regular expression without alternatives over the blocks of a host's pages:
a sequence of blocks, optional or repeated groups of blocks, and slots for text. It grows by
aligning one page after the other: blocks that both sides have are aligned in turn, others
become optional, and where a block comes again, all from its first place on becomes a
repeated group. Each slot sums up what the pages hold there, which tells articles from
menus and fixed notices. Pages are then read through the wrapper of their host.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.page_markup import Block, Field, read_blocks
from pluvio.sources.staging import staged

#: Elements and words of class, id or role that hold no article text.
OTHER_TAGS = frozenset("nav footer aside form head button select menu dialog template svg iframe object search".split())
OTHER_WORDS = frozenset(
    "ad ads advert advertisement advertising banner sponsor sponsored promo cookie cookies consent gdpr notice alert menu nav "
    "navbar navigation breadcrumb breadcrumbs sidebar widget header footer masthead comment comments disqus respond reply "
    "share sharing social related recommended newsletter subscribe login popup modal pagination toolbar "
    "complementary contentinfo search".split())
#: Places of articles, the surest last.
PLACES = ({"content", "post", "entry", "story"}, {"main"}, {"article"})
SLOT = "#"
MOST_LABELS = 64  # of a block's parts; beyond, class names are ignored there
TEMPLATE_PAGES = 3  # a text that so many pages of a host have in the same slot, all of them, is part of the template
FAN_IN = 64
HELD_HOSTS = 4096


def wrapper_of(part: Block | Field) -> dict:
    """The wrapper of a single block: ``parts`` is a list of groups, each with ``blocks`` by label."""
    if isinstance(part, Field):
        return {"pages": 1, "chars": len(part.text), "links": part.link_chars, "text": part.text[:200]}
    return {"parts": _folded([_group({SLOT if isinstance(p, Field) else p.label: wrapper_of(p)}) for p in part.parts])}


def _group(blocks: dict, optional: bool = False, repeated: bool = False) -> dict:
    return {"blocks": blocks, "optional": optional, "repeated": repeated}


def _joined(groups: list[dict], repeated: bool) -> dict:
    blocks = {}
    for group in groups:
        for label, block in group["blocks"].items():
            blocks[label] = merge(blocks[label], block) if label in blocks else block
    return _group(blocks, any(g["optional"] for g in groups), repeated or any(g["repeated"] for g in groups))


def _folded(groups: list[dict]) -> list[dict]:
    """``groups`` with every label in one place: from where a label came first on, all becomes a repeated group."""
    out, place = [], {}
    for group in groups:
        first = min((place[label] for label in group["blocks"] if label in place), default=None)
        if first is not None:
            group = _joined([*out[first:], group], repeated=True)
            del out[first:]
        place.update(dict.fromkeys(group["blocks"], len(out)))
        out.append(group)
    return out


def _aligned(left: list[dict], right: list[dict]) -> list[dict]:
    """Both sequences as one: groups that share a label, in order, are joined, the others optional."""
    place = {label: i for i, group in enumerate(right) for label in group["blocks"]}
    out, done = [], 0
    for group in left:
        at = min((place[label] for label in group["blocks"] if place.get(label, -1) >= done), default=None)
        if at is None:
            out.append({**group, "optional": True})
            continue
        out += [{**g, "optional": True} for g in right[done:at]]
        out.append(_joined([group, right[at]], repeated=False))
        done = at + 1
    return _folded(out + [{**g, "optional": True} for g in right[done:]])


def fitted(wrapper: dict, block: Block) -> list | None:
    """The slot of each text of a block, as pairs of both, if the wrapper fits the block as it is."""
    groups, at, found = wrapper["parts"], -1, []
    for part in block.parts:
        label = SLOT if isinstance(part, Field) else part.label
        if at < 0 or not groups[at]["repeated"] or label not in groups[at]["blocks"]:
            at += 1
            while at < len(groups) and label not in groups[at]["blocks"]:
                if not groups[at]["optional"]:
                    return None
                at += 1
            if at == len(groups):
                return None
        inner = groups[at]["blocks"][label]
        if label == SLOT:
            found.append((inner, part))
        elif (below := fitted(inner, part)) is None:
            return None
        else:
            found += below
    return found if all(g["optional"] for g in groups[at + 1:]) else None


def learn(wrapper: dict | None, page: Block) -> dict:
    """The wrapper after one more page: if it fits, only its sums change."""
    found = fitted(wrapper, page) if wrapper else None
    if found is None:
        return merge(wrapper, wrapper_of(page)) if wrapper else wrapper_of(page)
    for slot, text in found:
        slot["pages"] += 1
        slot["chars"] += len(text.text)
        slot["links"] += text.link_chars
        if slot["text"] is not None and slot["text"] != text.text[:200]:
            slot["text"] = None
    return wrapper


def _plain(groups: list[dict]) -> list[dict]:
    return _folded([_joined([_group({label.split(".")[0]: block}) for label, block in g["blocks"].items()], g["repeated"])
                    for g in groups])


def merge(left: dict, right: dict) -> dict:
    """The wrapper of all pages that either wrapper fits."""
    if "parts" not in left:
        same = left["text"] == right["text"]
        return {**{k: left[k] + right[k] for k in ("pages", "chars", "links")}, "text": left["text"] if same else None}
    plain = left.get("plain") or right.get("plain")
    sides = [_plain(w["parts"]) if plain and not w.get("plain") else w["parts"] for w in (left, right)]
    parts = _aligned(*sides)
    if not plain and sum(len(g["blocks"]) for g in parts) > MOST_LABELS:
        parts, plain = _plain(parts), True
    return {"parts": parts, "plain": True} if plain else {"parts": parts}


def place_of(label: str) -> int | None:
    """How surely a block holds the article: from 0 for any block to 3; None if it holds other things."""
    tag, _, names = label.partition(".")
    words = {tag, *names.replace("-", " ").replace("_", " ").split()}
    if tag in OTHER_TAGS or (words - {tag}) & OTHER_WORDS:
        return None
    return max((i for i, known in enumerate(PLACES, 1) if words & known), default=0)


def choose_slots(wrapper: dict, place: int = 0, repeated: bool = False) -> dict:
    """For each label below a block of the wrapper: what to do with it.

    A slot becomes the place of its text, or None if the text is no part of an article; a
    block becomes its place and the choices below it. Outside the places of articles, texts
    that all pages share and repeated lists of links are left out.
    """
    chosen = {}
    for group in wrapper["parts"]:
        for label, block in group["blocks"].items():
            again = repeated or group["repeated"]
            if label == SLOT:
                fixed = block["text"] is not None and block["pages"] >= TEMPLATE_PAGES
                menu = again and 2 * block["links"] > block["chars"]
                chosen[label] = None if not place and (fixed or menu) else place
            elif (own := place_of(label)) is None or (label.startswith("header") and not place):
                chosen[label] = None
            else:
                inner = max(place, own)
                chosen[label] = inner, choose_slots(block, inner, again)
    return chosen


def main_text(page: Block, slots: dict) -> str:
    """The text in the surest place that the page has, a line for each block."""
    lines, surest = [], 0

    def walk(block, choices, place):
        nonlocal surest
        surest = max(surest, place)
        for part in block.parts:
            if isinstance(part, Field):
                if (found := choices.get(SLOT, place)) is not None:
                    lines.append((found, part.text))
            elif (choice := choices.get(part.label, choices.get(part.tag))) is not None:
                walk(part, choice[1], choice[0])

    walk(page, slots, 0)
    return "\n".join(text for place, text in lines if place == surest)


def _learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper for each host among the pages of a task."""
    wrappers = {}

    def flush():
        rows = {"host": list(wrappers), "wrapper": [json.dumps(w) for w in wrappers.values()]}
        wrappers.clear()
        return pa.RecordBatch.from_pydict(rows, pa.schema([("host", pa.string()), ("wrapper", pa.string())]))

    for batch in batches:
        for host, html in zip(*[batch.column(i) for i in range(2)], strict=True):
            host = host.as_py()
            wrappers[host] = learn(wrappers.get(host), read_blocks(html.as_py()))
            if len(wrappers) >= HELD_HOSTS:
                yield flush()
    yield flush()


def _merge_group(rows: pd.DataFrame) -> pd.DataFrame:
    merged = None
    for text in rows["wrapper"].sort_values():
        merged = merge(merged, json.loads(text)) if merged else json.loads(text)
    return pd.DataFrame({"host": rows["host"].iloc[:1], "wrapper": [json.dumps(merged)]})


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """``host, wrapper`` (JSON) from all pages, a table of ``host`` and ``html``.

    Tasks learn from the pages they read; their wrappers of a host are then merged FAN_IN at
    a time, so a host with most of the pages never meets in one task.
    """
    wrappers = staged(pages.mapInArrow(_learn, "host string, wrapper string"), "page-wrappers")
    most = wrappers.groupBy("host").count().agg(F.max("count")).first()[0] or 0
    while most > 1:
        most = -(-most // FAN_IN)
        near = F.pmod(F.xxhash64("wrapper"), F.lit(most)).alias("near")
        wrappers = staged(wrappers.groupBy("host", near).applyInPandas(_merge_group, "host string, wrapper string"),
                          "page-wrappers")
    return wrappers


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col, url_col, text, n_chars`` of every page: its article without menus, adverts and the like.

    A block is a line. Nothing of an article is left out but what its markup names as
    something else, such as comments or a form. A page without an article gives what is
    neither a menu nor the same on all pages of its host. Null, empty and textless pages have an empty text; null or
    malformed addresses share one wrapper; repeated rows are each returned.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[^:/?#]+://([^/?#]*)", 1)), F.lit(""))
    read = pages.select(F.col(id_col), F.col(url_col), F.coalesce(html_col, F.lit("")).alias("page_html"), host.alias("page_host"))
    wrappers = learn_wrappers(read.select(F.col("page_host").alias("host"), F.col("page_html").alias("html")))
    wrapped = read.join(wrappers, F.col("page_host") == F.col("host"), "left").select(id_col, url_col, "page_html", "wrapper")
    schema = f"`{id_col}` {pages.schema[id_col].dataType.simpleString()}, `{url_col}` string, text string, n_chars long"

    def run(batches):
        slots = lru_cache(256)(lambda wrapper: choose_slots(json.loads(wrapper)))
        for batch in batches:
            texts = [main_text(read_blocks(html.as_py()), slots(wrapper.as_py()))
                     for html, wrapper in zip(batch.column(2), batch.column(3), strict=True)]
            columns = [*batch.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[id_col, url_col, "text", "n_chars"])

    return wrapped.mapInArrow(run, schema)
