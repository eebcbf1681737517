"""Main text of web pages by a site style tree.

The elements of all pages of a site are merged into one tree: elements with
the same tags and class names from the root down are one style node. A node's
importance has two parts. Its presentation says what it is for: an article,
or a menu, footer, advertisement or the like. Its content tells how much the
texts differ between the site's pages, as the entropy of their distribution:
what many pages repeat is not what a page is about. Branches of low importance are
removed from every page, and the rest is its main text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.llm.work import written

# Elements that do not start a new block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose end tag may be missing, with those that end them.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
# Elements and names that say what a branch is for.
MAIN = frozenset("article main".split())
ASIDE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer form head iframe input menu nav noscript object script select "
    "style svg template textarea title video".split()
)
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer header login masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo "
    "promotion related reply replies share sharing sidebar social sponsor sponsored subscribe subscription toolbar widget".split()
)
# Words for what readers wrote, in whatever longer name, and those that say no more than whether a page has any.
READERS = frozenset("comment comments disqus replies reply".split())
STATES = frozenset("closed disabled enabled has no open with without".split())
# Presentation of what only part of a name puts beside the text, as in post-header or comments-open.
DOUBTFUL = 0.25
# Share of a node's importance that its presentation has, the content having the rest, and the least importance kept.
# Content can so decide against an article's box and for a doubtful one. It cannot decide for a menu or an
# advertisement, as their texts may differ between pages as much as articles do.
PRESENTATION, LEAST = 0.45, 0.5
# Fewest texts of a node in a site for its own entropy; below, that of all sites together counts.
ENOUGH = 20

# A quote counts only behind an equals sign. What is never closed reaches to the end, so no place is looked at twice.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(>|\Z)""", re.DOTALL
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_RAW = {t: re.compile(rf"</{t}\b[^>]*>", re.IGNORECASE) for t in ("script", "style", "textarea", "title", "noscript", "iframe")}
_WORD = re.compile(r"[a-z]+")


def presentation(tag: str, names: str, above: float) -> float:
    """What a node is for: 1 the main text, 0 or less something beside it, else as the node above.

    Below 0 are elements that never hold main text. A name gives 0 at the
    least, and an article below it is main text again unless it has such a name too.
    """
    if above < 0 or tag in ASIDE_TAGS or (tag == "header" and above < 1):
        return -1.0
    if tag in ("html", "body"):  # their names describe the layout of the page
        return above
    if any(not READERS.isdisjoint(parts) and STATES.isdisjoint(parts) for parts in map(_WORD.findall, names.split())):
        return 0.0
    beside = not ASIDE_NAMES.isdisjoint(names.split())
    if (tag in MAIN or names == "main") and not (beside and above != 0.5):
        return 1.0
    if beside or above == 0:
        return 0.0
    return above if ASIDE_NAMES.isdisjoint(_WORD.findall(names)) else min(above, DOUBTFUL)


def importance(use: float, entropy: float | Column) -> float | Column:
    """The importance of a node that is not beside the text."""
    return PRESENTATION * use + (1 - PRESENTATION) * entropy


def blocks(page: str) -> Iterator[tuple[str, float, str]]:
    """The blocks of text of a page in order: style node, its presentation, and text.

    References are decoded and white space is one space. Tags that are
    missing, left open or closed twice do not stop it.
    """
    stack: list[tuple[str, str, float]] = [("", "", 0.5)]
    held: list[str] = []
    at, end = 0, len(page)

    def flush() -> Iterator[tuple[str, float, str]]:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            yield stack[-1][1], stack[-1][2], text

    while at < end:
        token = _TOKEN.search(page, at)
        if token is None:
            held.append(page[at:])
            break
        held.append(page[at : token.start()])
        at = token.end()
        if token[2] and not token[4]:  # a tag that never ends is text
            held.append(token[0])
            break
        tag = (token[2] or "").lower()
        if not tag or tag in INLINE:
            held.append(" " if tag == "br" else "")
            continue
        yield from flush()
        if token[1]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
            continue
        if tag in _RAW:  # its content is not markup
            close = _RAW[tag].search(page, at)
            at = close.end() if close else end
            continue
        if stack[-1][0] == "p" or tag in CLOSED_BY.get(stack[-1][0], ()):
            stack.pop()
        if tag not in VOID:
            names = " ".join(sorted("".join(m).lower() for m in _NAMES.findall(token[3]))) if token[3] else ""
            _, path, above = stack[-1]
            label = f"{tag}.{re.sub('[0-9]+', '0', names)}" if names else tag
            stack.append((tag, f"{path}/{label}", presentation(tag, names, above)))
    yield from flush()


def site(url: Column) -> Column:
    """The host of an address in lower case; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def _contents(pages: DataFrame) -> DataFrame:
    """How often each text stands in each style node of each site: (site, node, content, n)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (host, node, int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), signed=True))
                for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                for node, _, text in blocks(page or "")
            ]
            columns = zip(*rows) if rows else ([], [], [])
            kinds = (pa.string(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["site", "node", "content"])

    found = pages.mapInArrow(run, "site string, node string, content long")
    return found.groupBy("site", "node", "content").agg(F.count("*").alias("n"))


def _entropy(contents: DataFrame, *keys: str) -> DataFrame:
    """The entropy of the texts of each node, from 0 for one text throughout to 1 for all different, and their number."""
    total, spread = F.sum("n"), F.sum(F.col("n") * F.ln("n"))
    return contents.groupBy(*keys).agg(
        total.alias("texts"), F.when(total > 1, F.greatest(F.lit(0.0), 1 - spread / (total * F.ln(total)))).otherwise(1.0).alias("entropy")
    )


def style_tree(pages: DataFrame) -> DataFrame:
    """The content importance of every style node of every site: (site, node, texts, entropy); ``pages`` has site and html."""
    contents = written(_contents(pages), "page-contents")
    own = _entropy(contents, "site", "node")
    everywhere = _entropy(contents.groupBy("node", "content").agg(F.sum("n").alias("n")), "node").withColumnsRenamed(
        {"texts": "all_texts", "entropy": "common"}
    )
    few = F.when(F.col("all_texts") >= ENOUGH, F.col("common")).otherwise(1.0)
    entropy = F.when(F.col("texts") >= ENOUGH, F.col("entropy")).otherwise(few)
    return own.join(everywhere, "node").select("site", "node", "texts", entropy.alias("entropy"))


def main_text(pages: DataFrame, page: str = "html", url: str = "url", out: str = "text") -> DataFrame:
    """All rows and columns without ``page``, with the main text in ``out``.

    Blocks are joined by line feeds. A null or empty page, and one without
    main text, gives an empty text. Pages without an address are one site. A
    column named ``out`` is replaced.
    """
    pages = pages.drop(out)
    sited = pages.withColumn("__site", site(F.col(url)))
    tree = style_tree(sited.select("__site", page))
    # Other nodes are important enough whatever they are for, unless they are beside the text.
    dull = tree.where(importance(DOUBTFUL, F.col("entropy")) < LEAST)
    dull = written(dull.groupBy(F.col("site").alias("__of")).agg(F.collect_list(F.struct("node", "entropy")).alias("__dull")), "dull-nodes")
    rest = [f for f in pages.schema if f.name != page]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for source, nodes in zip(batch.column(page).to_pylist(), batch.column("__dull").to_pylist()):
                dull = {n["node"]: n["entropy"] for n in nodes or ()}
                kept = (t for node, use, t in blocks(source or "") if use > 0 and importance(use, dull.get(node, 1.0)) >= LEAST)
                texts.append("\n".join(kept))
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in rest), pa.array(texts, pa.string())], [*(f.name for f in rest), out])

    joined = sited.join(dull, F.col("__site") == F.col("__of"), "left").drop("__site", "__of")
    return joined.mapInArrow(run, T.StructType([*rest, T.StructField(out, T.StringType())]))
