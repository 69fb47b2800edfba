"""The main text of web pages, from markup and from what the pages of a host share.

Pages of one host carry the same menus, notices and teasers.  The operator concatenates the
word streams of a host's pages, sorts the suffixes by their first ``SHARED_WORDS`` words and
so finds the word sequences that stand in several texts; any longer repeat is a run of such
sequences.  Covered words are boilerplate, the runs between them are content.

Copies are no boilerplate.  Equal texts count as one.  A text without a run of
``SHARED_WORDS`` words of its own does not differ from others outside what they share: it
is a near copy and stays whole, and all near copies of a sequence together count as one text.

Markup corrects both sides.  Menus, headers, footers, sidebars, forms, adverts, notices and
reader comments never count as content.  Inside an ``article`` or ``main`` element, text is
content even when other pages quote it, unless texts as many as half of the host's pages carry it.

A host may own a third of all pages.  Its texts are dealt over blocks of about ``BLOCK_PAGES``.
Every block counts its own sequences, Spark adds the counts up over the whole host, and the
shared sequences return to the blocks that hold them, so the result is the same however pages are dealt out.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import materialize

SHARED_WORDS = 8  # a power of two
BLOCK_PAGES = 1000
#: Text in an article is boilerplate in more texts than this share of the host's pages, if there are so many.
ARTICLE_SHARE = 0.5
ARTICLE_TEXTS = 8
#: Other text is boilerplate in so many texts; two may quote each other.
OTHER_TEXTS = 3

_OTHER, _ARTICLE = range(2)
_CHROME_TAGS = frozenset("nav header footer aside form button dialog menu".split())
_ARTICLE_TAGS = frozenset(("article", "main"))
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_CHROME_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|login|menu|nav|navbar|"
    r"navigation|newsletter|notices?|popup|promo\w*|related|search|share|sharing|sidebar|social|sponsor\w*|subscribe|"
    r"toolbar|complementary|contentinfo)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Names that say the same as a whole; "related-work" or "search-methods" are titles of sections.
_WHOLE_NAMES = re.compile(
    r"header|(?:(?:article|blog|bottom|entry|inline|left|main|page|post|reader|right|site|top|user)s?[_-])*"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|login|menu|nav|navbar|navigation|"
    r"newsletter|notices?|popup|promo\w*|related|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|complementary|"
    r"contentinfo)(?:[_-](?:area|articles?|banner|bar|bottom|box|buttons?|container|form|icons?|inline|left|links?|list|menu|notice|"
    r"posts?|right|section|slot|stories|thread|top|widget|wrapper|[0-9]+))*",
    re.IGNORECASE,
)
#: Ids of sections often repeat their titles; these belong to no chapter of a text.
_SECTION_IDS = re.compile(r"(?:breadcrumbs?|comments?|disqus|navbar|newsletter|sidebar)(?:[_-](?:area|list|section|thread))?", re.IGNORECASE)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LISTS = frozenset(("ul", "ol", "menu"))
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: A quote opens a value only after an equals sign; elsewhere it is a character like others.
_ATTRIBUTES = r"""(?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+"""
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][\w:-]*)({_ATTRIBUTES})>|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)


def _named_chrome(tag: str, attributes: str, strict: bool) -> bool:
    """Whether the class, id or role of an element says that it is no content; if strict, as a whole name."""
    for kind, *values in _NAMES.findall(attributes):
        value, is_id = "".join(values), kind.lower() == "id"
        if is_id and tag in _HEADINGS:
            continue
        if is_id and tag == "section":
            named = _SECTION_IDS.fullmatch(value.strip())
        elif strict:
            named = any(map(_WHOLE_NAMES.fullmatch, value.split()))
        else:
            named = _CHROME_NAMES.search(value)
        if named:
            return True
    return False


def page_blocks(source: str) -> list[tuple[int, list[str]]]:
    """(zone, words) of the text blocks outside menus, forms and the like, in page order."""
    blocks: list[tuple[int, list[str]]] = []
    parts: list[str] = []
    articles, chrome, depth, at = 0, "", 0, 0

    def end_block() -> None:
        words = "".join(parts).split()
        if words:
            blocks.append((_ARTICLE if articles else _OTHER, words))
        parts.clear()

    for markup in _MARKUP.finditer(source):
        if not chrome and markup.start() > at:
            parts.append(html.unescape(source[at : markup.start()]))
        at = markup.end()
        tag = (markup[3] or "").lower()
        if not tag:
            continue
        closing = markup[2] == "/"
        if chrome in ("p", "li"):  # their end tags may be missing
            if chrome == "li" and tag in _LISTS:
                depth += -1 if closing else 1
            ends = tag not in _INLINE and tag not in _VOID if chrome == "p" else depth == 0 or depth == 1 and tag == "li"
            if not ends:
                continue
            chrome = ""
        elif chrome:
            if tag == chrome:
                depth += -1 if closing else 1
                chrome = chrome if depth else ""
            continue
        if tag not in _INLINE:
            end_block()
        if tag in _ARTICLE_TAGS:
            articles = max(0, articles + (-1 if closing else 1))
        elif not closing and tag not in _VOID and tag not in ("html", "body"):
            if tag in _CHROME_TAGS or "=" in markup[4] and _named_chrome(tag, markup[4], articles > 0 or tag in ("p", "li")):
                end_block()
                chrome, depth = tag, 1
    if not chrome:
        parts.append(html.unescape(source[at:]))
    end_block()
    return blocks


def main_text(source: str) -> tuple[int, str]:
    """The zone that holds the content of a page, and its words."""
    blocks = page_blocks(source)
    main = max((zone for zone, _ in blocks), default=_OTHER)
    return main, " ".join(word for zone, words in blocks if zone == main for word in words)


def suffix_groups(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all sequences of ``SHARED_WORDS`` words in suffix order, and which of them open a group of equal ones.

    ``words`` are the words of all texts, one text after the other; ``text`` says whose
    they are.  Ranks of suffixes by their first 1, 2, 4 ... words give the order.
    """
    rank, length = np.unique(words, return_inverse=True)[1].astype(np.int64), 1
    while length < SHARED_WORDS and len(rank) > length:
        pairs = rank[:-length] * (rank.max() + 1) + rank[length:]
        rank, length = np.unique(pairs, return_inverse=True)[1].astype(np.int64), 2 * length
    if length < SHARED_WORDS:
        return np.empty(0, np.int64), np.empty(0, bool)
    starts = np.flatnonzero(text[: len(rank)] == text[length - 1 :])  # within one text
    order = starts[np.lexsort((text[starts], rank[starts]))]
    opens = np.ones(len(order), bool)
    opens[1:] = rank[order][1:] != rank[order][:-1]
    return order, opens


def _word_stream(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, one text after the other, and the number of each word's text."""
    words = [text.split(" ") for text in texts]
    codes = {word: xxhash.xxh3_64_intdigest(word) for word in set().union(*words)}
    stream = np.fromiter((codes[word] for text in words for word in text), np.uint64)
    return stream, np.repeat(np.arange(len(words)), [len(text) for text in words])


def _sequence_keys(stream: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of the sequence at each start, the same in every block."""
    keys = np.zeros(len(starts), np.uint64)
    for offset in range(SHARED_WORDS):
        keys = (keys ^ stream[starts + offset]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


_TEXTS = "site long, part long, parts long, most double, text_key long, near_copy boolean, text string"
_COUNTS = "site long, part long, key long, texts long, near_copies long"


def _distinct(texts: pa.Table) -> pa.Table:
    """Each text once; equal texts have one key and lie in one block."""
    return texts.take(pa.array(np.unique(texts["text_key"].to_numpy(), return_index=True)[1]))


def _count_block(texts: pa.Table) -> pa.Table:
    """How many texts of one block hold each sequence, near copies apart.

    Sequences that cannot reach the limit of their host are left out.  Texts are dealt by
    hash, so each of ``parts`` blocks has about an equal share of the texts that hold a sequence.
    """
    texts = _distinct(texts)
    site, part, parts, most = (texts[name][0].as_py() for name in ("site", "part", "parts", "most"))
    stream, text = _word_stream(texts["text"].to_pylist())
    order, opens = suffix_groups(stream, text)
    first, owner, near_copy = np.flatnonzero(opens), text[order], texts["near_copy"].to_numpy()
    once = opens | np.append(True, owner[1:] != owner[:-1])[: len(order)]
    kinds = (once & ~near_copy[owner], once & near_copy[owner])
    own, copies = (np.add.reduceat(kind.astype(np.int64), first) if len(first) else first for kind in kinds)
    least = most + 1 if parts == 1 else 1 if most < ARTICLE_TEXTS - 1 else most / parts / 2
    found = own + (copies > 0) >= np.floor(least)
    keys = _sequence_keys(stream, order[first[found]])
    columns = np.full(len(keys), site), np.full(len(keys), part), keys, own[found], copies[found]
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=["site", "part", "key", "texts", "near_copies"])


def _covered_words(texts: pa.Table, counts: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """The texts that hold sequences over their limit, by number, and which of their words these cover."""
    if not len(counts):
        return
    stream, text = _word_stream(texts["text"].to_pylist())
    starts = np.flatnonzero(text[: 1 - SHARED_WORDS] == text[SHARED_WORDS - 1 :])
    keys = _sequence_keys(stream, starts)
    order = np.argsort(counts["key"].to_numpy())
    known, held = counts["key"].to_numpy()[order], counts["held"].to_numpy()[order]
    place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    over = starts[(known[place] == keys) & (held[place] > texts["most"].to_numpy()[text[starts]])]
    covered = np.zeros(len(stream), bool)
    for offset in range(SHARED_WORDS):
        covered[over + offset] = True
    ends = np.cumsum(np.bincount(text, minlength=len(texts)))
    for number in np.unique(text[over]):
        yield int(number), covered[ends[number - 1] if number else 0 : ends[number]]


def _mark_near_copies(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """The texts with shared sequences; near copies have no long run of other words."""
    texts, numbers, near_copy = _distinct(texts), [], []
    for number, covered in _covered_words(texts, counts):
        own_runs = np.diff(np.flatnonzero(np.concatenate(([True], covered, [True])))) - 1
        numbers.append(number)
        near_copy.append(bool(own_runs.max() < SHARED_WORDS))
    found = texts.take(pa.array(numbers, pa.int64()))
    return found.set_column(found.column_names.index("near_copy"), "near_copy", pa.array(near_copy, pa.bool_()))


def _cut_shared(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """The own words of the texts that differ from those they share sequences with."""
    keys, cut = [], []
    for number, covered in _covered_words(texts, counts):
        if not texts["near_copy"][number].as_py():
            words = texts["text"][number].as_py().split(" ")
            keys.append((texts["site"][number].as_py(), texts["text_key"][number].as_py()))
            cut.append(" ".join(word for word, shared in zip(words, covered) if not shared))
    columns = pa.array([k[0] for k in keys], pa.int64()), pa.array([k[1] for k in keys], pa.int64()), pa.array(cut, pa.string())
    return pa.table(columns, names=["site", "text_key", "cut"])


def _with_host_counts(texts: DataFrame, use: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``use`` to every block of texts and the counts, over the whole host, of the sequences in it."""
    counts = texts.groupBy("site", "part").applyInArrow(_count_block, _COUNTS)
    held = F.sum("texts") + F.max(F.signum("near_copies")).cast("long")
    shared = counts.groupBy("site", "key").agg(held.alias("held"), F.collect_list("part").alias("in_parts"))
    returned = shared.where(F.col("held") >= OTHER_TEXTS).select("site", F.explode("in_parts").alias("part"), "key", "held")
    return texts.groupBy("site", "part").cogroup(returned.groupBy("site", "part")).applyInArrow(use, schema)


def _read_pages(once: bool):
    """Main texts of pages; if ``once``, a task gives equal texts of a host once and empty ones never."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()
        for batch in batches:
            numbers, sites, keys, articles, texts = [], [], [], [], []
            for number, (host, source) in enumerate(zip(batch["host"].to_pylist(), batch["html"].to_pylist())):
                zone, text = main_text(source)
                key = xxhash.xxh3_64_intdigest(f"{zone} {host}") - (1 << 63), xxhash.xxh3_64_intdigest(text) - (1 << 63)
                if once and (not text or key in seen):
                    continue
                if once:
                    seen.add(key)
                for column, value in zip((numbers, sites, keys, articles, texts), (number, *key, zone == _ARTICLE, text)):
                    column.append(value)
            if len(seen) > 1_000_000:
                seen.clear()
            kept = batch.select(["host"] if once else ["page_id", "url"]).take(pa.array(numbers, pa.int64()))
            added = pa.array(sites, pa.int64()), pa.array(keys, pa.int64()), pa.array(articles, pa.bool_()), pa.array(texts, pa.string())
            names = [*kept.schema.names, "site", "text_key", "in_article", "text"]
            yield pa.RecordBatch.from_arrays([*kept.columns, *added], names=names)

    return read


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    White space inside a block becomes one space, and so does the end of a block.  A null
    or empty page has an empty text.  Pages without ``url`` form one host, repeated rows get
    equal texts and do not count as shared, and an empty table gives an empty result.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    rows = pages.select(host.alias("host"), "page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    added = "site long, text_key long, in_article boolean, text string"

    # Written first, so that the join knows how small it is and need not move the texts.
    hosts = materialize(rows.groupBy("host").agg(F.count(F.lit(1)).alias("pages")), "page-hosts")
    parts = F.ceil(F.col("pages") / BLOCK_PAGES)
    article_limit = F.greatest(F.lit(ARTICLE_TEXTS - 1.0), ARTICLE_SHARE * F.col("pages"))
    texts = (
        rows.select("host", "html")
        .mapInArrow(_read_pages(once=True), f"host string, {added}")
        .join(hosts, "host")
        .select(
            "site",
            F.pmod("text_key", parts).alias("part"),
            parts.alias("parts"),
            F.when(F.col("in_article"), article_limit).otherwise(OTHER_TEXTS - 1.0).alias("most"),
            "text_key",
            F.lit(False).alias("near_copy"),
            "text",
        )
    )
    sharing = materialize(_with_host_counts(texts, _mark_near_copies, _TEXTS), "page-text")
    cut = materialize(_with_host_counts(sharing, _cut_shared, "site long, text_key long, cut string"), "page-text")
    read = rows.mapInArrow(_read_pages(once=False), f"page_id long, url string, {added}")
    return read.join(cut, ["site", "text_key"], "left").select("page_id", "url", F.coalesce("cut", "text").alias("text"))
