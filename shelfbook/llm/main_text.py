"""Main text of web pages: flat text blocks, told apart by a decision tree.

A page becomes a flat list of text blocks.  The tree decides for each block by
its word count and link density, those of the blocks before and after it, and
what kind of element holds it.  It is trained on a small table of labelled blocks.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

FEATURES = ("words", "link_density", "words_before", "links_before", "words_after", "links_after", "holder")

#: Kinds of the element around a block, from its tags, classes and ids.
PLAIN, ARTICLE, ASIDE = 0, 1, 2

#: Labelled blocks: the features above, then whether the block belongs to the main text.  Made up for this purpose
#: after common page layouts: titles, paragraphs, lists and tables of articles; menus, notices, adverts and comments.
LABELLED_BLOCKS = (
    (8, 0.0, 0, 0.0, 60, 0.0, 1, 1), (60, 0.0, 8, 0.0, 45, 0.05, 1, 1), (1, 0.0, 30, 0.0, 25, 0.0, 1, 1),
    (2, 0.0, 80, 0.0, 5, 0.0, 1, 1), (5, 1.0, 40, 0.0, 40, 0.0, 1, 1), (12, 0.4, 22, 0.1, 31, 0.0, 1, 1),
    (150, 0.02, 3, 0.0, 0, 0.0, 1, 1), (3, 0.0, 1, 1.0, 90, 0.0, 1, 1), (25, 0.9, 12, 0.0, 3, 0.0, 1, 1),
    (4, 0.0, 4, 0.0, 4, 0.0, 1, 1), (1, 0.0, 1, 0.0, 1, 0.0, 1, 1), (35, 0.0, 2, 1.0, 6, 1.0, 1, 1),
    (40, 0.0, 55, 0.0, 38, 0.1, 0, 1), (75, 0.05, 6, 0.0, 80, 0.0, 0, 1), (22, 0.0, 60, 0.0, 2, 1.0, 0, 1),
    (18, 0.1, 33, 0.0, 41, 0.0, 0, 1), (110, 0.1, 1, 1.0, 0, 0.0, 0, 1), (28, 0.2, 3, 1.0, 50, 0.0, 0, 1),
    (7, 0.0, 1, 1.0, 65, 0.0, 0, 1), (6, 0.0, 45, 0.0, 52, 0.0, 0, 1), (3, 0.0, 70, 0.0, 30, 0.0, 0, 1),
    (15, 0.0, 0, 0.0, 0, 0.0, 0, 1), (14, 0.0, 12, 0.0, 16, 0.0, 0, 1), (12, 0.0, 2, 1.0, 14, 0.0, 0, 1),
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 0), (2, 1.0, 3, 1.0, 2, 1.0, 0, 0), (5, 0.9, 2, 1.0, 60, 0.0, 0, 0),
    (3, 1.0, 0, 0.0, 1, 1.0, 0, 0), (9, 0.8, 70, 0.0, 8, 0.9, 0, 0), (30, 0.9, 20, 0.8, 25, 0.9, 0, 0),
    (4, 0.0, 2, 1.0, 3, 1.0, 0, 0), (2, 0.0, 1, 1.0, 1, 1.0, 0, 0), (12, 0.7, 40, 0.0, 0, 0.0, 0, 0),
    (1, 1.0, 1, 1.0, 1, 1.0, 2, 0), (40, 0.0, 60, 0.0, 3, 1.0, 2, 0), (9, 0.0, 2, 1.0, 50, 0.0, 2, 0),
    (25, 0.1, 80, 0.0, 0, 0.0, 2, 0), (100, 0.0, 30, 0.0, 45, 0.0, 2, 0), (3, 0.0, 0, 0.0, 8, 0.0, 2, 0),
    (60, 0.0, 12, 0.0, 20, 0.0, 2, 0), (6, 0.5, 90, 0.0, 1, 1.0, 2, 0), (15, 0.0, 15, 0.0, 15, 0.0, 2, 0),
)

#: Elements whose content is never text of the page.
HIDDEN = ("script", "style", "noscript", "template", "svg", "head", "title", "iframe", "object", "canvas",
          "annotation", "annotation-xml", "select", "textarea", "button")
#: Elements that end a block where they begin and where they end.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section
    summary table tbody td tfoot th thead tr ul""".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold something else than the main text.
ASIDE_TAGS = frozenset("nav aside footer form menu dialog fieldset".split())
#: Words for such elements in classes, ids and roles, and words that add nothing to them.
_ASIDE_WORD = (r"(?:ads?|advert[a-z]*|banner|sponsor[a-z]*|promo[a-z]*|cookies?|consent|gdpr|notice|alert|popup|modal|overlay|"
               r"newsletter|subscribe|signup|login|nav[a-z]*|menu[a-z]*|breadcrumbs?|side-?bar|aside|related|recommend[a-z]*|widgets?|"
               r"share|sharing|social|comments?|disqus|repl(?:y|ies)|respond|footer|foot|masthead|site-?header|page-?header|"
               r"toolbar|search|pagination|pager|contentinfo|complementary|form)")
_NEUTRAL_WORD = (r"(?:site|page|main|global|primary|secondary|top|bottom|area|box|bar|block|list|section|wrap|wrapper|"
                 r"container|inner|links?|buttons?|icons?|items?|posts?|articles?|stories|text|message|\d+)")
#: A whole name made of these words; in others, such as has-sidebar or category-social, they tell of something else.
ASIDE_NAMES = re.compile(rf"(?<!\S)(?:{_NEUTRAL_WORD}[_-]+)*{_ASIDE_WORD}(?:[_-]+(?:{_ASIDE_WORD}|{_NEUTRAL_WORD}))*(?!\S)",
                         re.IGNORECASE)

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)|"
                    # As in browsers, a quote opens a value only right after the equals sign.
                    r"<(/?)([a-zA-Z][^\s/>]*)((?>[^>=]+|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)(?:>|\Z)", re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)\s*=\s*("[^"]*"|'[^']*'|[^\s"'][^\s]*)""")
_PARAGRAPH = re.compile(r"<p[\s>].*?(?=</?p[\s>]|</form|\Z)", re.IGNORECASE | re.DOTALL)
_ARTICLE = re.compile(r"<(?:article|main)[\s>]", re.IGNORECASE)
_TAG = re.compile(r"<[^>]*>")
_FORM_END = re.compile(r"</form\s*>", re.IGNORECASE)
#: A form with so many words in paragraphs is wrapped around a page, not a part of it.
PAGE_WORDS = 60
_ENDS = {name: re.compile(rf"</{name}\s*>", re.IGNORECASE) for name in HIDDEN}


def _wraps_page(page: str, at: int) -> bool:
    """Whether the form that begins before `at` holds the page's text, as some site frameworks have it."""
    end = _FORM_END.search(page, at)
    end = end.start() if end else len(page)
    if _ARTICLE.search(page, at, end):
        return True
    return sum(len(_TAG.sub(" ", x[0]).split()) for x in _PARAGRAPH.finditer(page, at, end)) >= PAGE_WORDS


def text_blocks(page: str) -> list[tuple[str, float, int]]:
    """(text, link density, kind of holder) of each block of a page, in order; blocks without text are left out.

    An article inside an element that is named as an aside is a comment or a
    teaser, unless the page has no other article: then the name misleads.
    """
    blocks: list[tuple[str, float, int, int]] = []
    parts: list[str] = []
    linked = at = 0
    in_link = False
    # Each with the kind of what it holds: by tags and names, by names inside of articles only, and by tags alone.
    open_tags: list[tuple[str, int, int, int]] = []

    def add(piece: str) -> None:
        nonlocal linked
        if piece:
            piece = html.unescape(piece)
            parts.append(piece)
            linked += len("".join(piece.split())) if in_link else 0

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            named, unnamed = open_tags[-1][1:3] if open_tags else (PLAIN, PLAIN)
            blocks.append((text, linked / max(1, len(text.replace(" ", ""))), named, unnamed))
        parts.clear()
        linked = 0

    while token := _TOKEN.search(page, at):
        add(page[at:token.start()])
        at = token.end()
        if token[2] is None:
            continue
        name, ending = token[2].lower(), bool(token[1])
        if name == "svg" and token[3].endswith("/"):
            continue
        if name in _ENDS and not ending:
            end = _ENDS[name].search(page, at)
            at = end.end() if end else len(page) if name != "head" else at
            continue
        if name == "a":
            in_link = not ending
        elif name == "br":
            parts.append(" ")
        if name in BLOCKS:
            close()
            in_link = False
        if ending:
            if any(x[0] == name for x in open_tags):
                while open_tags.pop()[0] != name:
                    pass
        elif name not in VOID and (name in BLOCKS or name in ("span", "ins")):
            if name in ("p", "li") and open_tags and open_tags[-1][0] == name:
                open_tags.pop()
            names = " ".join(value.strip("\"'") for key, value in _ATTRIBUTE.findall(token[3]) if key.lower() in ("class", "id", "role"))
            inside = any(x[0] in ("article", "main") for x in open_tags)
            named, unnamed, tagged = open_tags[-1][1:] if open_tags else (PLAIN, PLAIN, PLAIN)
            if name == "form" and _wraps_page(page, at):
                pass
            elif name in ASIDE_TAGS or name == "header" and not inside:
                named = unnamed = tagged = ASIDE
            elif name in ("article", "main"):
                unnamed = max(tagged, ARTICLE)
                named = unnamed if name == "main" else max(named, ARTICLE)
            elif name not in ("body", "html") and ASIDE_NAMES.search(names):
                named = unnamed = ASIDE
            open_tags.append((name, named, unnamed, tagged))
    add(page[at:])
    close()
    misled = all(named != ARTICLE for _, _, named, _ in blocks)
    return [(text, density, unnamed if misled else named) for text, density, named, unnamed in blocks]


def train_tree(spark: SparkSession) -> tuple:
    """The decision tree as nested tuples (feature, threshold, left, right); a leaf is a bool."""
    rows = spark.createDataFrame([tuple(map(float, x)) for x in LABELLED_BLOCKS], [*FEATURES, "label"]).coalesce(1)
    data = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    model = DecisionTreeClassifier(maxDepth=6, seed=1).fit(data)

    def walk(node) -> tuple | bool:
        if node.numDescendants() == 0:
            return node.prediction() == 1
        split = node.split()
        return split.featureIndex(), split.threshold(), walk(node.leftChild()), walk(node.rightChild())

    return walk(model._call_java("rootNode"))


def main_text(page: str | None, tree: tuple) -> str:
    """The blocks that the tree takes for main text, one a line."""
    blocks = text_blocks(page or "")
    sizes = [(0, 0.0), *((len(text.split()), density) for text, density, _ in blocks), (0, 0.0)]
    kept = []
    for i, (text, _, kind) in enumerate(blocks):
        values, node = (*sizes[i + 1], *sizes[i], *sizes[i + 2], kind), tree
        while not isinstance(node, bool):
            node = node[2] if values[node[0]] <= node[1] else node[3]
        if node:
            kept.append(text)
    return "\n".join(kept)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """One row per page: id, url, text and n_chars.

    White space inside a block becomes one space and blocks are joined by line
    breaks.  A null or empty page, or one without main text, has an empty text.
    Repeated rows are kept; other columns are ignored.
    """
    tree = train_tree(pages.sparkSession)
    source = pages.select(id_col, url_col, html_col)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [main_text(page.as_py(), tree) for page in part.column(2)]
                yield pa.record_batch([part.column(0), part.column(1), pa.array(texts, pa.string()),
                                       pa.array([len(x) for x in texts], pa.int64())],
                                      [id_col, url_col, "text", "n_chars"])

    kinds = dict(source.dtypes)
    return source.mapInArrow(extract, f"`{id_col}` {kinds[id_col]}, `{url_col}` {kinds[url_col]}, "
                                      "text string, n_chars long")


def page_texts(spark, folder: str) -> DataFrame:
    """Main text of every page of the pages table."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
