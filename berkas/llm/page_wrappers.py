"""Main text of web pages by wrappers inferred from the pages of each host.

A wrapper is a union-free regular expression over the tags of a host's pages: elements in
order, each required, optional or repeated, with slots for text. It starts as the first
page; every further page is aligned with it, and a mismatch turns elements into optional
or repeated ones and fixed strings into slots. Wrappers align with each other in the same
way, so scan tasks infer their own and a host's pages never meet in one task. A string stays
fixed while every page has it; such welcome and legal lines belong to the host, not to articles.

The wrapper also counts the text that its slots hold over all pages. The innermost element
that holds nearly all running text of the host, and every heading and paragraph, is its
article; a page's main text is what that element contains, without fixed strings and the
menus, adverts and forms inside it.
"""

from __future__ import annotations

import difflib
import html
import json
import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berkas.llm.scratch import Scratch

TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(?P<raw>script|style|noscript|template|svg|iframe|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|$)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>|[^<]+|<", re.I | re.S)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*[\"']?([^\"'>]*)", re.I)

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements that end with the next one of their kind, and those that no longer hold them.
SELF_ENDING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
HOLDERS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "option": {"select"}}
# Elements, and words in their class, id or role, that are never part of an article.
ASIDE_TAGS = {"nav", "header", "footer", "aside", "form", "button", "select", "textarea", "menu", "dialog", "head", "object", "canvas"}
ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|menu|modal|nav|navbar|navigation|newsletter|"
    r"notice|pager|pagination|popup|promo|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)

# Names such as "with-sidebar" tell what a page or an article has, not what it is.
HAVING = re.compile(r"(?:^|(?<=\s))(?:with|without|has|no)[_-]\S*", re.I)

# Elements that a page itself declares as its article, and those whose text is part of one.
ARTICLE_TAGS = {"article", "main"}
TEXT_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6", "p", "blockquote", "pre"}
# The article's element holds at least this share of the running text of its parent.
ARTICLE_SHARE = 0.7
# Text inside links counts as running text only by this share.
LINK_SHARE = 0.1
# Wrappers tell elements apart down to this depth; deeper ones count as part of theirs.
DEEPEST = 100
# Strings count as fixed once so many pages with different texts have them all.
FIXED_PAGES = 5


class Element:
    """An element of a page or a wrapper: its parts in order, and the text directly in it.

    The outermost one also has the strings that all its pages share, and up to
    ``FIXED_PAGES`` of their different texts, both as hashes.
    """

    __slots__ = ("key", "parts", "chars", "optional", "repeated", "fixed", "texts")

    def __init__(self, key: str, parts=(), chars: float = 0.0, optional: bool = False, repeated: bool = False, fixed=(), texts=()):
        self.key, self.parts, self.chars, self.optional, self.repeated = key, list(parts), chars, optional, repeated
        self.fixed, self.texts = frozenset(fixed), frozenset(texts)

    def packed(self) -> list:
        return [self.key, [p.packed() for p in self.parts], self.chars, self.optional, self.repeated, sorted(self.fixed), sorted(self.texts)]

    @staticmethod
    def unpacked(data: list) -> "Element":
        key, parts, *rest = data
        return Element(key, map(Element.unpacked, parts), *rest)

    def text(self) -> float:
        return self.chars + sum(p.text() for p in self.parts)


def events(page: str) -> Iterator[tuple[str, str]]:
    """('open', key), ('close', tag), ('text', decoded text) and ('void', tag), well nested.

    A key is the tag and, for blocks, the names in its class, id and role without digits.
    """
    stack: list[str] = []
    for token in TOKEN.finditer(page):
        tag = (token["tag"] or "").lower()
        if not tag:
            if token["raw"] is None and (token[0] == "<" or token[0][0] != "<"):
                yield "text", html.unescape(token[0])
        elif tag in VOID:
            yield "void", tag
        elif token["end"]:
            if tag in stack:
                while (last := stack.pop()) != tag:
                    yield "close", last
                yield "close", tag
        else:
            ends = "p" if tag not in INLINE else None
            for kind in filter(None, (ends, tag if tag in SELF_ENDING else None)):
                inner = stack[max((i + 1 for i, t in enumerate(stack) if t in HOLDERS.get(kind, ())), default=0) :]
                if kind in inner:
                    while (last := stack.pop()) != kind:
                        yield "close", last
                    yield "close", kind
            stack.append(tag)
            names = "" if tag in INLINE else " ".join(NAMED.findall(token["attributes"]))
            yield "open", f"{tag} {re.sub(r'[0-9]+', '', names)}".strip()
    while stack:
        yield "close", stack.pop()


def is_aside(key: str, in_article: bool = False) -> bool:
    """Whether an element is none of the article; the header of an article itself is part of it."""
    tag, _, names = key.partition(" ")
    if tag in ("html", "body", "main"):
        return False
    return tag in ASIDE_TAGS and not (in_article and tag == "header") or bool(ASIDE_WORDS.search(HAVING.sub("", names)))


def string_hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) >> 1


def page_element(page: str) -> Element:
    """The blocks of one page as an expression; text in asides and inline tags is folded in."""
    root = Element("")
    # of each open element: where its text goes, and whether it is an aside or an article
    stack, depth, asides, articles, links = [(root, False, False)], 0, 0, 0, 0
    blocks: list[list[str]] = [[]]
    for kind, what in events(page):
        if kind != "text" and what.split()[0] not in INLINE:
            blocks.append([])
        elif what == "br":
            blocks[-1].append(" ")
        if kind == "open":
            tag, holder = what.split()[0], stack[-1][0]
            if tag in INLINE:
                links += what == "a"
                stack.append((holder, False, False))
            else:
                aside, article = is_aside(what, articles > 0), tag in ARTICLE_TAGS
                depth, asides, articles = depth + 1, asides + aside, articles + article
                if depth <= DEEPEST:
                    holder.parts.append(part := Element(what))
                    holder = part
                stack.append((holder, aside, article))
        elif kind == "close":
            done, aside, article = stack.pop()
            if what in INLINE:
                links -= what == "a"
            else:
                if depth <= DEEPEST:
                    done.parts = fold(done.parts)
                depth, asides, articles = depth - 1, asides - aside, articles - article
        elif kind == "text" and not asides:
            stack[-1][0].chars += len(what.strip()) * (LINK_SHARE if links else 1)
            blocks[-1].append(what)
    root.parts = fold(root.parts)
    lines = list(filter(None, (" ".join("".join(b).split()) for b in blocks)))
    if lines:
        root.fixed, root.texts = frozenset(map(string_hash, lines)), frozenset([string_hash("\n".join(lines))])
    return root


def fold(parts: list[Element]) -> list[Element]:
    """Neighbours with equal keys become one repeated element."""
    out: list[Element] = []
    for part in parts:
        if out and out[-1].key == part.key:
            out[-1] = align(out[-1], part)
            out[-1].repeated = True
        else:
            out.append(part)
    return out


def align(a: Element, b: Element) -> Element:
    """One expression that matches what either matches; their texts are added up."""
    parts: list[Element] = []
    for how, i, j, k, m in difflib.SequenceMatcher(None, [p.key for p in a.parts], [p.key for p in b.parts], autojunk=False).get_opcodes():
        if how == "equal":
            parts += map(align, a.parts[i:j], b.parts[k:m])
        else:
            for part in a.parts[i:j] + b.parts[k:m]:
                part.optional = True
                parts.append(part)
    # pages without text leave the strings of the others as they are
    fixed = a.fixed & b.fixed if a.texts and b.texts else a.fixed | b.fixed
    texts = sorted(a.texts | b.texts)[:FIXED_PAGES]
    return Element(a.key, fold(parts), a.chars + b.chars, a.optional or b.optional, a.repeated or b.repeated, fixed, texts)


def has_article_text(element: Element) -> bool:
    """Whether headings or paragraphs with text, outside asides, are in ``element``."""
    if element.key.split()[0] in TEXT_TAGS and element.text():
        return True
    return any(map(has_article_text, element.parts))


def article_path(wrapper: Element) -> list[str]:
    """Keys from the page down to the innermost element with nearly all running text.

    It ends at a declared article, and before an element beside which article text stands.
    """
    path, element = [], wrapper
    while element.parts and element.key.partition(" ")[0] not in ARTICLE_TAGS:
        largest = max(element.parts, key=Element.text)
        if largest.repeated or largest.text() < ARTICLE_SHARE * element.text() or not largest.text() or largest.key.split()[0] in TEXT_TAGS:
            break
        if any(has_article_text(part) for part in element.parts if part is not largest):
            break
        path.append(largest.key)
        element = largest
    return path


def main_text(page: str, path: list[str], fixed: frozenset[int] = frozenset()) -> str:
    """The article's blocks, one per line; the whole page's where it lacks the path.

    Strings that are ``fixed`` for the host are left out, unless they are most of the text.
    """
    for wanted in (path, []):
        blocks, block, stack, depth, asides, articles, found = [], [], [], 0, 0, 0, not wanted
        for kind, what in events(page):
            tag = what.split()[0] if kind in ("open", "close", "void") else ""
            if kind == "text":
                if depth == len(wanted) and not asides:
                    block.append(what)
                continue
            if tag not in INLINE:
                blocks.append("".join(block))
                block = []
            elif tag == "br":
                block.append(" ")
            if kind == "open":
                inside = depth < len(wanted) and len(stack) == depth and wanted[depth] == what
                depth += inside
                found |= depth == len(wanted)
                aside, article = is_aside(what, articles > 0) and not inside, tag in ARTICLE_TAGS
                asides, articles = asides + aside, articles + article
                stack.append((inside, aside, article))
            elif kind == "close":
                inside, aside, article = stack.pop()
                depth, asides, articles = depth - inside, asides - aside, articles - article
        if found:
            lines = list(filter(None, (" ".join(b.split()) for b in [*blocks, "".join(block)])))
            own = [line for line in lines if string_hash(line) not in fixed] if fixed else lines
            return "\n".join(own if 2 * sum(map(len, own)) >= sum(map(len, lines)) else lines)
    return ""


def host_of(url: str = "url"):
    return F.lower(F.coalesce(F.regexp_extract(url, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1), F.lit("")))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Per host of ``pages`` (url, html) its wrapper, the path to its article and its fixed strings.

    Every page takes part. Columns: host, path (array of keys), fixed (array of hashes), wrapper (JSON).
    """

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wrappers: dict[str, Element] = {}
        for batch in batches:
            for host, page in zip(batch["host"], batch["html"]):
                element = page_element(page)
                wrappers[host] = align(wrappers[host], element) if host in wrappers else element
        yield pd.DataFrame({"host": list(wrappers), "wrapper": [json.dumps(w.packed()) for w in wrappers.values()]}, dtype=object)

    def whole(group: pd.DataFrame) -> pd.DataFrame:
        found = [Element.unpacked(json.loads(w)) for w in group["wrapper"]]
        wrapper = found[0]
        for other in found[1:]:
            wrapper = align(wrapper, other)
        fixed = sorted(wrapper.fixed) if len(wrapper.texts) == FIXED_PAGES else []
        return pd.DataFrame({"host": group["host"].iloc[:1], "path": [article_path(wrapper)], "fixed": [fixed], "wrapper": [json.dumps(wrapper.packed())]})

    known = pages.filter("html IS NOT NULL").select(host_of().alias("host"), "html")
    return known.mapInPandas(partial, "host string, wrapper string").groupBy("host").applyInPandas(whole, "host string, path array<string>, fixed array<long>, wrapper string")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): page_id, url, text and n_chars.

    NULL or empty html gives an empty text. Pages without a host share one wrapper.
    """

    @F.pandas_udf("string")
    def extract(htmls: pd.Series, paths: pd.Series, fixed: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, [] if p is None else list(p), frozenset(() if f is None else f.tolist())) for h, p, f in zip(htmls, paths, fixed)], dtype=object)

    with Scratch(pages.sparkSession) as scratch:
        paths = scratch.keep(infer_wrappers(pages).select("host", "path", "fixed"))
    found = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host_of().alias("host")).join(paths, "host", "left")
    return found.select("page_id", "url", extract("html", "path", "fixed").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
