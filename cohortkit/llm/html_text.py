"""Main text of web pages from shallow features of flat text blocks.

A page is cut into flat blocks at block-level tags. A decision tree, trained on the blocks of small labelled
pages, tells article text from boilerplate by the number of words and the link density of a block and of its
neighbours, by how much running text stands beside it in the same container, and by hints that tags and names give.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.common import read

# Tags that do not end a block.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q rb rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr "
    "math mfrac mi mn mo mover mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover "
    "semantics".split())
# Tags whose content is never text of the page. They don't end a block either.
HIDDEN_TAGS = frozenset(
    "annotation annotation-xml canvas iframe noscript object option script select style svg template textarea title".split())
# Tags that hold parts of a text and are no containers of their own.
TEXT_TAGS = frozenset(
    "blockquote br caption center dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 header hgroup hr img li ol p pre table tbody td "
    "tfoot th thead tr ul".split())
# Tags around boilerplate.
BOILERPLATE_TAGS = frozenset("nav header footer aside form button dialog menu".split())
# Tags around articles.
ARTICLE_TAGS = frozenset("article main".split())
# Tags that the next one of their kind ends.
IMPLIED_ENDS = frozenset("p li tr td th dt dd".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words in a class, id or role that mark boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies consent "
    "disclaimer footer header login menu modal nav navbar navigation newsletter notice pagination popup promo "
    "promoted related share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# Words that may follow such a word without changing what the name says; others do, as in notice-period.
PLACING_WORDS = frozenset(
    "area articles bar block body bottom box button buttons container content desktop form group inner item items left link "
    "links list main media mobile outer panel posts primary right row secondary section slot stories text top unit wrap "
    "wrapper".split())
# Names that only describe what else a page or an article has, such as has-sidebar, tag-social or comments-open.
DESCRIBING_STARTS = frozenset("has with without no category tag".split())

FEATURES = ["words", "links", "words_before", "links_before", "words_after", "links_after", "beside", "container"]

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*'|[\"'])*+)(?:>|\Z)", re.S)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_NAME_WORDS = re.compile(r"[a-z]+")


def _names_boilerplate(name: str) -> bool:
    """Whether a single class, id or role names a container of boilerplate, and not just a trait."""
    found = _NAME_WORDS.findall(name.split("--")[0])
    start = next((i for i, word in enumerate(found) if word in DESCRIBING_STARTS), len(found))
    found = found[:start]
    while len(found) > 1 and found[-1] in PLACING_WORDS:
        found.pop()
    return bool(found) and found[-1] in BOILERPLATE_NAMES


def _marks_boilerplate(attributes: str) -> bool:
    return any(_names_boilerplate(name) for found in _NAMED.findall(attributes) for name in " ".join(found).lower().split())


def flat_blocks(page: str) -> list[tuple[str, int, float, int, int]]:
    """Text, words, link density, running words beside it and kind of container of every block with text, in page order.

    Unclosed, crossed and truncated tags are taken as browsers do: an end tag closes everything opened
    since its start tag, and what is never closed lasts to the end of the page. An article inside a container
    that only its name marks as boilerplate is an article; inside a boilerplate tag it is not.
    """
    blocks, parts, opened = [], [], []
    # Words outside links in each container, and the one that is open.
    running, inside = [0], 0
    # 1 in an article, -1 in boilerplate by name, -2 in boilerplate by tag.
    place, words, linked, links = 0, 0, 0, 0

    def end_block() -> None:
        nonlocal words, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((text, words, min(1.0, linked / words) if words else 0.0, inside, max(place, -1)))
            running[inside] += words - linked
        parts.clear()
        words = linked = 0

    def add(text: str) -> None:
        nonlocal words, linked
        if text:
            parts.append(text)
            count = len(text.split())
            words += count
            linked += count * (links > 0)

    at = 0
    while match := _TOKEN.search(page, at):
        add(page[at:match.start()])
        at = match.end()
        closing, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag in HIDDEN_TAGS and not closing:
            if not attributes.endswith("/"):
                close = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
                at = close.end() if close else len(page)
            continue
        if tag == "a":
            links = 0 if closing else 1
        if tag in INLINE_TAGS:
            continue
        end_block()
        if tag in VOID_TAGS:
            continue
        if not closing:
            while opened and (opened[-1][0] == "p" or opened[-1][0] == tag and tag in IMPLIED_ENDS):
                _, place, inside = opened.pop()
            opened.append((tag, place, inside))
            if tag not in TEXT_TAGS:
                running.append(0)
                inside = len(running) - 1
            if tag == "header" and place == 1:
                pass  # an article's own headline
            elif tag in BOILERPLATE_TAGS:
                place = -2
            elif tag not in ("html", "body") and _marks_boilerplate(attributes):
                place = min(place, -1)
            elif tag in ARTICLE_TAGS and place > -2:
                place = 1
        elif any(tag == name for name, _, _ in opened):
            while opened:
                name, place, inside = opened.pop()
                if name == tag:
                    break
    add(page[at:])
    end_block()
    # Where a page marks its article, what stands outside is marked as well.
    marked = any(block[-1] == 1 for block in blocks)
    return [(text, count, density, running[where], kind or -marked) for text, count, density, where, kind in blocks]


def features(blocks: list[tuple[str, int, float, int, int]]) -> list[tuple]:
    """The features of every block, in the order of FEATURES."""
    edge = (0, 0.0)
    shapes = [edge, *(block[1:3] for block in blocks), edge]
    return [(*own, *before, *after, *block[3:]) for before, own, after, block in zip(shapes, shapes[1:], shapes[2:], blocks)]


def labelled_pages() -> Iterator[str]:
    """Made-up pages to learn from: words of articles are "story", all others "other".

    Articles of several shapes stand in containers of several kinds, between menus, adverts and footers that are
    marked by tags, by names or not at all.
    """
    story = lambda n: " ".join(["story"] * n)
    other = lambda n: " ".join(["other"] * n)
    linked = lambda n, count: "".join(f"<li><a href=x>{other(n)}</a>" for _ in range(count))
    articles = [[8, 60, 45, 80], [5, 18, 18], [12, 150], [7, 1, 30, 2, 90, 1, 3, 1, 25], [200], [6, 25, 4, 40, 3, 35], [17], [70, 2]]
    wrappers = ["<article>{}</article>", "<main><div>{}</div></main>", "<div>{}</div>", "<section class=content>{}</section>"]
    around = [
        (f"<nav>{linked(1, 5)}</nav><div class=ad>{other(12)}</div>", f"<footer>{other(9)}</footer>"),
        (f"<ul>{linked(1, 6)}</ul><div>{other(6)}</div>", f"<div>{other(7)}<a href=x>{other(3)}</a></div>"),
        (f"<header><h1>{other(3)}</h1></header><div class=cookie-notice>{other(45)}</div>",
         f"<div id=comments><p>{other(60)}<p>{other(8)}<p>{other(300)}</div><div class=sidebar><p>{other(35)}<p>{other(90)}</div>"),
        (f"<div class=promo>{other(200)}</div><div class=ad>{other(4)}</div>", f"<div class=ad>{other(15)}</div>"),
        (f"<div class=menu>{linked(2, 4)}</div>", f"<div>{linked(8, 5)}</div><aside><p>{other(50)}<p>{other(2)}</aside>"),
    ]
    for before, after in around:
        for wrapper in wrappers:
            for sizes in articles:
                body = f"<h1>{story(sizes[0])}</h1>" + "".join(f"<p>{story(n)}</p>" for n in sizes[1:])
                inner = f"<aside>{other(30)}</aside><div class=share>{other(20)}</div>" if len(sizes) > 4 else ""
                yield f"<body>{before}{wrapper.format(body + inner)}{after}</body>"
                if len(sizes) < 5:
                    # Every part in a container of its own, and lists of sources that are links.
                    yield f"<body>{before}{wrapper.format(''.join(f'<div>{story(n)}</div>' for n in sizes))}{after}</body>"
                    yield f"<body>{before}{wrapper.format(body + f'<ul><li><a href=x>{story(3)}</a><li>{story(9)}</ul>')}{after}</body>"


def train_tree(spark: SparkSession, pages: Iterable[str] | None = None) -> tuple:
    """Decision tree over block features as nested tuples: (feature, threshold, left, right) or a leaf's class.

    In ``pages``, blocks of articles begin with the word "story".
    """
    rows = []
    for blocks in map(flat_blocks, pages or labelled_pages()):
        rows += [(*map(float, values), float(block[0].startswith("story"))) for values, block in zip(features(blocks), blocks)]
    table = spark.createDataFrame(rows, [*FEATURES, "label"]).coalesce(1)
    model = DecisionTreeClassifier(maxDepth=8, seed=1).fit(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(table))

    def unfold(lines: list[str]):
        line = lines.pop(0).strip()
        if line.startswith("Predict"):
            return float(line.split()[-1])
        feature, threshold = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        left = unfold(lines)
        lines.pop(0)
        return int(feature), float(threshold), left, unfold(lines)

    return unfold(model.toDebugString.strip().splitlines()[1:])


def main_text(page: str | None, tree: tuple) -> str:
    """Article text of a page: the blocks that the tree accepts, one per line."""
    blocks = flat_blocks(page) if page else []
    kept = []
    for block, values in zip(blocks, features(blocks)):
        node = tree
        while isinstance(node, tuple):
            node = node[2] if values[node[0]] <= node[1] else node[3]
        if node:
            kept.append(block[0])
    return "\n".join(kept)


def extract_text(pages: DataFrame, tree: tuple | None = None) -> DataFrame:
    """page_id, url, text and n_chars of every row; a null or textless page has an empty text."""
    tree = tree or train_tree(pages.sparkSession)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page, tree) for page in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("bigint"), "url", "html").mapInArrow(
        each, "page_id bigint, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read(spark, data_dir, "pages"))
