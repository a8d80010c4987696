"""Extracts the main text of web pages with wrappers that are inferred for every host.

A wrapper is a regular expression without alternatives: a sequence of tags, text slots, optional items and
repeated groups. It is inferred from the pages of one host alone. A page is a stream of tokens: block
tags and texts, with inline tags as part of the text. Consecutive repetitions of a piece of the stream become a
repeated group. The stream is then aligned with the wrapper so far: items that only one of them has become
optional, a single piece that the other one repeats joins its group, and texts that differ become slots.

Every task folds its pages into one wrapper per host, and these partial wrappers are aligned with each other in
the same way, so a host with a third of all pages takes no longer than its share of each task.

A host's pages with an ``article`` or ``main`` and those with neither have wrappers of their own. The article is
what the wrapper has inside these elements, or everything if it has neither. Menus,
headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are left out wherever they
are, and without an ``article`` also texts that are the same on all such pages of the host, if at least
``AGREE`` of these differ in the rest.

Rows and values: NULL and empty pages have an empty text, and pages without a URL share one wrapper. Pages that
end early are read as far as they go. Repeated rows are extracted alike. The result has fixed columns.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_right
from collections import Counter
from difflib import SequenceMatcher
from hashlib import blake2b
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.storage import materialise

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z) | <[!?/][^a-zA-Z][^>]*(?:>|\Z) | <![^>]*(?:>|\Z)
                     | <(script|style|template|noscript|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)
                     | <(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)(?:>|\Z) | ([^<]+|<)""", re.S | re.I | re.X)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

#: Tags that are part of the text around them.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that need no end tag, or have none.
OPEN = frozenset("p li dt dd tr td th thead tbody tfoot option hr input meta link base col source".split())
#: Elements, and words in class, id or role, that mark what is not the article.
ELSEWHERE = frozenset("head nav header footer aside form button select dialog menu".split())
MARKED = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent contentinfo complementary
                   cookie cookies disclaimer footer header login menu modal nav navbar navigation newsletter notice notices popup promo
                   related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
#: Words that may stand beside these in one name, such as "site-footer"; "post-header" names a part of the article.
BESIDE = frozenset("""area bar block body bottom box button buttons container content footer form global group header inner item items
                   left link links list main menu page primary reader right secondary section site slot text thread top unit user widget wrap wrapper""".split())
MAIN = frozenset(("article", "main"))
#: Distinct pages that must agree in a text before it counts as the host's own.
AGREE = 10


def marks_in(attributes: str) -> set[str]:
    """The words in an element's class, id and role that mark it as no part of the article."""
    marks = set()
    for name in " ".join(ATTRIBUTE.findall(attributes)).lower().split():
        words = set(re.findall("[a-z]+", name))
        if words <= MARKED | BESIDE:
            marks |= words & MARKED
    return marks


def tokens(html: str | None) -> list[tuple[str, str]]:
    """Block tags, as (symbol, ""), and texts, as ("#", text), in page order."""
    out, text = [], []

    def end_text():
        if found := " ".join(unescape("".join(text)).split()):
            out.append(("#", found))
        text.clear()

    for raw, closing, name, attributes, words in TOKEN.findall(html or ""):
        name = name.lower()
        if words:
            text.append(words)
        elif name in INLINE:
            text.append(" " if name == "br" else "")
        elif name:
            end_text()
            if closing:
                if name not in OPEN:
                    out.append(("/" + name, ""))
            else:
                marks = marks_in(attributes) if attributes else ()
                out.append((".".join([name, *sorted(marks)]), ""))
    end_text()
    return out


def regions(symbols: list[str]) -> list[tuple[bool, bool]]:
    """For each token, whether it is inside a main element and whether inside one that is not the article.

    A marked article is a comment or a teaser. A header inside the article is part of it."""
    stack, out, opened = [], [], Counter()
    main = other = 0
    for symbol in symbols:
        if symbol[0] == "/":
            while opened[symbol[1:]]:
                name, a, b = stack.pop()
                main, other = main - a, other - b
                opened[name] -= 1
                if name == symbol[1:]:
                    break
        elif symbol != "#":
            name, *marks = symbol.split(".")
            if name not in OPEN:
                a = name in MAIN
                if main:
                    marks = [m for m in marks if m != "header"]
                b = name in ELSEWHERE and not (name == "header" and main) or bool(marks) and name not in ("html", "body", "main")
                stack.append((name, a, b))
                opened[name] += 1
                main, other = main + a, other + b
        out.append((main > 0, other > 0))
    return out


class Wrapper:
    """A host's expression: items, whether each is optional, and the text that a slot always had.

    ``pages`` has fingerprints of distinct pages, ``AGREE`` at most."""

    def __init__(self, items: list[str], texts: list[str | None], optional: list[bool] | None = None, pages: list[str] | None = None):
        self.items, self.texts, self.pages = items, texts, pages or []
        self.optional = optional or [False] * len(items)

    def align(self, other: Wrapper) -> Wrapper:
        """The wrapper that matches what either one matches."""
        if self.items != other.items:
            groups = {i for i in (*self.items, *other.items) if i[0] == "("}
            a, b = (w.grouped(groups) for w in (self, other))
        else:
            a, b = self, other
        items, texts, optional = [], [], []
        same = [("equal", 0, len(a.items), 0, len(b.items))] if a.items == b.items else SequenceMatcher(None, a.items, b.items, False).get_opcodes()
        for kind, i, j, k, m in same:
            if kind == "equal":
                items += a.items[i:j]
                texts += [x if x == y else None for x, y in zip(a.texts[i:j], b.texts[k:m])]
                optional += [x or y for x, y in zip(a.optional[i:j], b.optional[k:m])]
            else:
                items += a.items[i:j] + b.items[k:m]
                texts += a.texts[i:j] + b.texts[k:m]
                optional += [True] * (j - i + m - k)
        return Wrapper(items, texts, optional, sorted({*a.pages, *b.pages})[:AGREE])

    def grouped(self, groups: set[str]) -> Wrapper:
        items, starts = join_groups(self.items, groups)
        ends = [*starts[1:], len(self.items)]
        return Wrapper(items, [self.texts[s] if e == s + 1 else None for s, e in zip(starts, ends)],
                       [all(self.optional[s:e]) for s, e in zip(starts, ends)], self.pages)

    def article(self) -> list[bool]:
        """For each item, whether its texts belong to the article."""
        symbols = [(k, s) for k, item in enumerate(self.items) for s in re.findall(r"[^\s()+]+", item)]
        places = regions([s for _, s in symbols])
        within = any(main for main, _ in places)
        out = [False] * len(self.items)
        for (k, symbol), (main, other) in zip(symbols, places):
            out[k] |= symbol == "#" and main == within and not other
        return out

    def boilerplate(self) -> list[str | None]:
        """For each item, the text that all of the host's pages have there."""
        agreed = len(self.pages) >= AGREE
        return [text if agreed and not optional else None for text, optional in zip(self.texts, self.optional)]


def _encode(items: list[str], codes: dict[str, str]) -> str:
    return "".join(codes.setdefault(i, chr(0x10000 + len(codes))) for i in items)


def fold(items: list[str]) -> tuple[list[str], list[int]]:
    """Replaces repetitions by groups, inner ones first; also returns where each new item begins."""
    starts = list(range(len(items)))
    while True:
        codes: dict[str, str] = {}
        coded, new, places, at = _encode(items, codes), [], [], 0
        for m in re.finditer(r"(.{1,24}?)\1+", coded, re.S):
            new += [*items[at:m.start()], f"({' '.join(items[m.start():m.end(1)])})+"]
            places += [*starts[at:m.start()], starts[m.start()]]
            at = m.end()
        if not at:
            return items, starts
        items, starts = new + items[at:], places + starts[at:]


def join_groups(items: list[str], groups: set[str]) -> tuple[list[str], list[int]]:
    """Lets a single occurrence of a group's body stand for the group, as do several in a row."""
    starts = list(range(len(items)))
    for group in sorted(groups, key=lambda g: (len(g), g)):
        codes: dict[str, str] = {}
        body = [x for x in re.findall(r"\([^()]*\)\+|[^\s()]+", group[1:-2])]
        coded = _encode(items, codes)
        piece, whole = re.escape(_encode(body, codes)), re.escape(_encode([group], codes))
        new, places, at = [], [], 0
        for m in re.finditer(f"(?:{piece}|{whole})+", coded):
            new += [*items[at:m.start()], group]
            places += [*starts[at:m.start()], starts[m.start()]]
            at = m.end()
        items, starts = new + items[at:], places + starts[at:]
    return items, starts


def page_wrapper(page: list[tuple[str, str]]) -> tuple[Wrapper, list[int]]:
    """A page as a wrapper that matches it, and where each item begins in the page."""
    items, starts = fold([s for s, _ in page])
    ends = [*starts[1:], len(page)]
    return Wrapper(items, [page[a][1] if b == a + 1 and page[a][1] else None for a, b in zip(starts, ends)]), starts


def page_fingerprint(page: list[tuple[str, str]]) -> str:
    """The same for pages whose texts differ only in menus, adverts and the like."""
    texts = [text for (_, text), (_, other) in zip(page, regions([s for s, _ in page])) if text and not other]
    return blake2b("\n".join(texts).encode("utf-8", "surrogatepass"), digest_size=8).hexdigest()


def has_main(page: list[tuple[str, str]]) -> bool:
    return any(symbol.partition(".")[0] in MAIN for symbol, _ in page)


def extract(html: str | None, wrapper: Wrapper, known: dict) -> str:
    """The article's blocks, joined by blank lines. ``known`` keeps alignments for pages of the same form."""
    return article_text(tokens(html), wrapper, known)


def article_text(page: list[tuple[str, str]], wrapper: Wrapper, known: dict) -> str:
    if not page:
        return ""
    form = tuple(s for s, _ in page)
    if form not in known:
        own, starts = page_wrapper(page)
        items, joined = join_groups(own.items, {i for i in wrapper.items if i[0] == "("})
        wanted, shared, own_article = wrapper.article(), wrapper.boilerplate(), regions(list(form))
        use: list[bool | None] = [None] * len(items)
        always: list[str | None] = [None] * len(items)
        for a, b, n in SequenceMatcher(None, wrapper.items, items, False).get_matching_blocks():
            use[b:b + n], always[b:b + n] = wanted[a:a + n], shared[a:a + n]
        begins = [starts[j] for j in joined]
        within = any(main for main, _ in own_article)
        flags = []
        for k, (symbol, (main, other)) in enumerate(zip(form, own_article)):
            item = bisect_right(begins, k) - 1
            said = use[item]
            flags.append((symbol == "#" and not other and (said if said is not None else main == within),
                          None if within else always[item]))
        if len(known) > 20_000:
            known.clear()
        known[form] = flags
    return "\n\n".join(text for (_, text), (use, always) in zip(page, known[form]) if use and text != always)


def _infer(batches):
    """Partial wrappers for each host in a task: of its pages with a main element, and of the others."""
    import pandas as pd
    found: dict[tuple[str, bool], Wrapper] = {}
    for rows in batches:
        for host, html in zip(rows["host"], rows["html"]):
            if page := tokens(html):
                own = page_wrapper(page)[0]
                key = host, has_main(page)
                own.pages = [] if key[1] else [page_fingerprint(page)]
                found[key] = found[key].align(own) if key in found else own
    yield pd.DataFrame([(*key, _dump(w)) for key, w in found.items()], columns=["host", "main", "wrapper"])


def _dump(w: Wrapper) -> str:
    return json.dumps([w.items, w.texts, w.optional, w.pages])


def _merge(rows):
    import pandas as pd
    first, *rest = (Wrapper(*json.loads(x)) for x in sorted(rows["wrapper"]))
    for other in rest:
        first = first.align(other)
    return pd.DataFrame({"host": rows["host"].iloc[:1], "main": rows["main"].iloc[:1], "wrapper": [_dump(first)]})


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host``, ``main_wrapper`` (for pages with a main element) and ``plain_wrapper`` for the rows' ``host`` and ``html``."""
    schema = "host string, main boolean, wrapper string"
    merged = pages.select("host", "html").mapInPandas(_infer, schema).groupBy("host", "main").applyInPandas(_merge, schema)
    return materialise(merged.groupBy("host").agg(F.max(F.when(F.col("main"), F.col("wrapper"))).alias("main_wrapper"),
                                                  F.max(F.when(~F.col("main"), F.col("wrapper"))).alias("plain_wrapper")), "wrappers")


def main_texts(pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: ``page_id``, ``url``, ``text`` and ``n_chars``."""
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][^:/]*://([^/?#]+)", 1)), F.lit(""))
    rows = rows.withColumn("host", host)
    rows = rows.join(infer_wrappers(rows), "host", "left").select("page_id", "url", "html", "main_wrapper", "plain_wrapper")

    def run(batches):
        import pyarrow as pa
        wrappers: dict[str, tuple[Wrapper, dict]] = {}
        for batch in batches:
            texts = []
            for html, *choice in zip(*(batch.column(c).to_pylist() for c in ("html", "plain_wrapper", "main_wrapper"))):
                page = tokens(html)
                wrapper = choice[has_main(page)]
                if wrapper is not None and wrapper not in wrappers:
                    wrappers[wrapper] = Wrapper(*json.loads(wrapper)), {}
                texts.append(article_text(page, *wrappers[wrapper]) if wrapper is not None else "")
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                              pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return rows.mapInArrow(run, f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long")
