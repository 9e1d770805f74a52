"""Main text of web pages by two passes of block rules.

A page is cut into blocks at its block-level tags.  The first pass decides
each block by itself: link density, length and the density of stop words tell
running text from menus and notices, and named page parts (navigation,
adverts, comments, forms and so on) are never text.  Short blocks stay open;
in the second pass they take the label of the nearest decided block.  So do
code and table cells with few stop words.  On pages in languages whose stop
words aren't known, length and link density decide alone.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Frequent function words of English, German, French, Spanish, Italian and Portuguese.
STOP_WORDS = frozenset("""
a about after all also an and any are as at be because been but by can could did do for from had has have he her his how
i if in into is it its may more most no not of on one only or other our out over she so some such than that the their them
then there these they this to under up was we were what when which who will with would you your
aber als am an auch auf aus bei bin bis das dass dem den der des die dieser doch du durch ein eine einem einen einer er es
für hat ich ihr im ist kann mit nach nicht noch nur oder sehr sein sich sie sind um und von vor war was wenn werden wie wir
wird zu zum zur über
au aux avec ce ces cette comme dans de des du elle en est et il ils je la le les leur lui mais ne nous on ou où par pas plus
pour qu que qui sa se ses son sont sur un une vous été être
al como con cuando de del donde el ella en entre era es esta este ha hay la las lo los me muy más no nos o para pero por que
se ser si sin sobre son su sus también un una y ya
che ci come da dei del della di è gli ha i il le lo nel non per più sono una
ao à da das do dos e em foi mais na nas no nos não os ou pela pelo são um uma
""".split())

RAW = "script|style|noscript|template|textarea|select|svg|math|iframe|object|canvas|title"
# A quotation mark only opens a value right after an equals sign; elsewhere it is part of a name or value.
ATTRIBUTES = r"""(?>[^>=]|=\s*+(?>"[^"]*"|'[^']*'|[^\s>"'][^\s>]*+|))*+"""
# A tag that nothing closes runs to the page's end, so no character is looked at again.
TOKEN = re.compile(rf"""<!--.*?(?:-->|\Z)|<({RAW})\b{ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"""
                   rf"""|<(/?)([a-zA-Z][^\s/>]*+)({ATTRIBUTES})(>|\Z)|<[!?/][^>]*+(>|\Z)""", re.S | re.I)
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
OUTSIDE = frozenset("nav footer aside form menu dialog fieldset button label input".split())  # page parts that aren't text
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
# Words in the names of page parts that aren't text.
OUTSIDE_NAMES = frozenset("""ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary
consent contentinfo cookie cookies disclaimer disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice
notification pager pagination popup privacy promo promotion related replies reply search share sharing sidebar signup skip social sponsor
sponsored subscribe subscription tags toolbar widget widgets""".split())
DATA = frozenset("pre td th".split())  # may be text without stop words
CLOSED_BY_NEXT = frozenset("p li td th tr dt dd".split())  # whose end tag may be missing
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())

SHORT, LONG = 70, 200  # characters
MAX_LINKED = 0.33  # share of a block's characters in links
ALL_LINKED = 0.9  # within a marked article, only blocks that are hardly more than links are menus
HARDLY_ANY_STOP_WORDS, FEW_STOP_WORDS, MANY_STOP_WORDS = 0.05, 0.15, 0.3


@dataclass
class Block:
    outside: bool  # within a page part that isn't text
    article: int  # number of the marked article around it, from 1; 0 outside of any
    names: tuple[int, ...]  # elements around it that are named like page parts that aren't text
    heading: bool
    data: bool = False  # code or a table cell
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""
    good: bool | None = None


def blocks(html: str) -> list[Block]:
    """The page's blocks of text in order."""
    found, stack = [], []  # stack: (tag, outside, article, names)
    around: dict[int, tuple[int, ...]] = {}  # names around each article
    current, links, at, n_named = Block(False, 0, (), False), 0, 0, 0

    def text(raw: str) -> None:
        if raw:
            current.parts.append(raw)
            if links:
                current.linked += len(raw.strip())

    for token in TOKEN.finditer(html):
        if token[5] == "" or token[6] == "":  # never closed: this and what follows is text
            break
        text(html[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "a":
            links = 0 if token[2] else 1
        if tag == "br":
            text(" ")
        named = not token[2] and tag not in EMPTY and _named_outside(token[4] or "")
        if tag in EMPTY and tag not in BLOCKS or tag not in BLOCKS | OUTSIDE and not named and not (stack and stack[-1][0] == tag):
            continue
        links = 0
        if current.parts:
            found.append(current)
        if token[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                del stack[depth:]
        elif tag != "hr":
            if stack and stack[-1][0] in CLOSED_BY_NEXT and (tag == stack[-1][0] or stack[-1][0] == "p"):
                stack.pop()
            if tag not in CLOSED_BY_NEXT or named:
                outside, article, names = stack[-1][1:] if stack else (False, 0, ())
                if not article and tag in ("article", "main"):
                    article = len(around) + 1
                    around[article] = names
                outside = outside or tag in OUTSIDE or tag == "header" and not article
                if named and tag not in ("html", "body", "article", "main"):
                    n_named += 1
                    names = (*names, n_named)
                stack.append((tag, outside, article, names))
        current = Block(*(stack[-1][1:] if stack else (False, 0, ())), heading=not token[2] and re.fullmatch("h[1-6]", tag) is not None,
                        data=not token[2] and tag in DATA)
    text(html[at:])
    found.append(current)
    for block in found:
        block.text = " ".join(unescape("".join(block.parts)).split())
    found = [b for b in found if b.text]
    wrappers = _wrappers(found, around)
    for block in found:
        block.outside = block.outside or not wrappers.issuperset(block.names)
    return found


def _wrappers(found: list[Block], around: dict[int, tuple[int, ...]]) -> set[int]:
    """Named elements that hold the main text, whatever their names say.

    These are the elements around the article with the most running text, and
    those with more than half of that article's running text, or of the
    page's if it marks no article.
    """
    running = [(b, len(b.text)) for b in found if not b.outside and len(b.text) >= SHORT and b.linked <= MAX_LINKED * len(b.text)]
    sizes, held = Counter(), Counter()
    for block, size in running:
        sizes[block.article] += size
    article = max(around, key=lambda a: sizes[a], default=0)
    for block, size in running:
        if block.article == article:
            held.update(dict.fromkeys(block.names, size))
    return {*around.get(article, ()), *(n for n, size in held.items() if 2 * size > sizes[article])}


def _named_outside(attributes: str) -> bool:
    return any(not OUTSIDE_NAMES.isdisjoint(re.split(r"[^a-z]+", n.lower())) for n in NAMES.findall(attributes)) if "=" in attributes else False


def _stop_words(text: str) -> tuple[int, int]:
    """Numbers of stop words and of all words."""
    words = [w.strip(".,;:!?\"'()#*$%&").lower() for w in text.split()]
    return sum(w in STOP_WORDS for w in words), len(words)


def knows_language(found: list[Block]) -> bool:
    """Whether the page's long blocks of prose have more than hardly any known stop words."""
    counts = [_stop_words(b.text) for b in found
              if not (b.outside or b.data or b.heading) and len(b.text) >= SHORT and b.linked <= MAX_LINKED * len(b.text)]
    return sum(n for n, _ in counts) >= HARDLY_ANY_STOP_WORDS * sum(n for _, n in counts)


def decide(block: Block, known: bool = True) -> bool | None:
    """Whether a block is text; None if that can't be told from the block itself.

    ``known`` tells whether the page is in a language whose stop words are known.
    """
    if block.outside:
        return False
    size = len(block.text)
    if block.article:
        return block.heading or block.linked < ALL_LINKED * size
    if block.linked > MAX_LINKED * size:
        return False
    if size < SHORT or block.heading:
        return None
    if not known:
        return None if block.data else True
    stop_words, words = _stop_words(block.text)
    density = stop_words / words
    if density >= MANY_STOP_WORDS or size >= LONG and density >= FEW_STOP_WORDS:
        return True
    return None if density >= FEW_STOP_WORDS or block.data else False


def main_text(html: str | None) -> str:
    """The page's main text, one line per block.

    Character references are decoded and white space inside a block becomes
    one space.  In the second pass an open block takes the label of the
    nearest decided one, counted in blocks; of two equally near, text wins.
    Headings look only ahead, to what they introduce.  A page without any
    decided text keeps its open blocks.  Null and empty pages give "".
    """
    found = blocks(html or "")
    # in a marked article no stop words are needed
    known = all(b.article or b.outside for b in found) or knows_language(found)
    labels = [decide(b, known) for b in found]
    if True not in labels:
        return "\n".join(b.text for b, label in zip(found, labels) if label is None)
    ahead, following = [], None
    for i in range(len(found) - 1, -1, -1):
        following = i if labels[i] is not None else following
        ahead.append(following)
    ahead.reverse()
    out, previous = [], None
    for i, (block, label) in enumerate(zip(found, labels)):
        if label is not None:
            previous = i
        else:
            near = [j for j in (ahead[i], None if block.heading and ahead[i] is not None else previous) if j is not None]
            least = min(abs(j - i) for j in near)
            label = any(labels[j] for j in near if abs(j - i) == least)
        if label:
            out.append(block.text)
    return "\n".join(out)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            rows = batch.slice(start, 256)
            texts = [main_text(h) for h in rows.column(rows.schema.get_field_index("html")).to_pylist()]
            kept = [c for c in rows.schema.names if c != "html"]
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(rows.schema.get_field_index(c)) for c in kept), pa.array(texts, pa.string())], names=[*kept, "text"])


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replace each page's markup by its main text, in a column ``text``; other columns stay."""
    rest = [c for c in pages.columns if c not in (html, "text")]
    schema = T.StructType([*(pages.schema[c] for c in rest), T.StructField("text", T.StringType())])
    return pages.select(*rest, F.col(html).alias("html")).mapInArrow(_extract, schema)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every row of the ``pages`` table."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
