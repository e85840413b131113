"""Main text of web pages: the run of words and tags with the highest score."""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.tables import bounded_sample

MARK = re.compile(
    r"""<!--(?:.*?-->|.*\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)(?:>|\Z)""",
    re.S,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements whose content is never shown as text.
HIDDEN = frozenset("head noscript script style svg template textarea title iframe object canvas".split())
#: Of these, those whose content is read up to the closing tag, whatever it holds.
RAW = frozenset("script style textarea title".split())
#: Elements around an article, or within it, that aren't part of it.
ASIDE = frozenset("aside button dialog footer form menu nav select".split())
#: Words in an element's class, id or role that say the same, if only words of layout stand with them.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer menu nav navbar navigation newsletter notice popup promo related share sharing sidebar social "
    "sponsor sponsored subscribe widget".split()
)
#: Words of layout, which tell nothing about what an element holds.
LAYOUT = frozenset(
    "area bar block bottom box button buttons container div group header icons inner item items left link links list "
    "main message module overlay panel policy post posts primary right secondary section site slot top unit wrap wrapper".split()
)
#: Parts of a text that are its own whatever their names.
OWN = frozenset("blockquote figure h1 h2 h3 h4 h5 h6 pre table".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new block closes if they are still open.
CLOSED_BY_BLOCK = frozenset(("p",))
MAIN = frozenset(("article", "main"))
#: Elements whose names never make them an aside; those of a page's body tell of its layout.
WRAPPERS = MAIN | {"html", "body"}


def names_aside(named: str) -> bool:
    """Whether one of the names in an element's attributes calls it an aside: ``ad-slot`` does, ``related-work`` doesn't."""
    parts = (set(re.findall(r"[a-z]{2,}", name)) for name in named.split())
    return any(words & ASIDE_NAMES and words <= ASIDE_NAMES | LAYOUT for words in parts)


class Token(NamedTuple):
    """A run of text or a tag, with what its weight is looked up by."""

    kind: str
    text: str | None
    aside: bool
    main: bool
    named: tuple[int, ...] = ()


def around_article(seen: list[Token]) -> set[int]:
    """Which of the elements that are named like asides hold the article, and so aren't any.

    These are the elements around the top heading and, in pages that mark their article, around
    its text: of the marked texts in the fewest such elements, the longest counts,
    since comments and teasers may be marked as articles too.
    """
    shown = [t for t in seen if not t.aside]
    marked = [t for t in shown if t.main]
    holders = {i for t in marked or shown if t.kind == "<h1>" for i in t.named}
    words: Counter = Counter()
    for t in marked:
        if t.text:
            words[t.named] += len(t.text.split())
    if words := +words:
        holders.update(min(words, key=lambda named: (len(named), -words[named])))
    return holders


def tokens(page: str) -> list[Token]:
    """A page's texts and tags in order, each with whether it is in an aside.

    An element is an aside by its tag or by its names, unless the latter holds the article.
    """
    seen = list(read_tokens(page))
    holders = around_article(seen) if any(t.named for t in seen) else set()
    return [t._replace(aside=True) if t.named and not holders.issuperset(t.named) else t for t in seen]


def read_tokens(page: str) -> Iterator[Token]:
    """Read a page from start to end as texts and tags, with the open elements that are named like asides.

    A text's kind is the nearest open block with its class names, so that a weight
    can tell a paragraph from a menu entry. Unclosed elements, comments and tags
    end with the page.
    """
    at, open_ = 0, []  # name, kind, aside, hidden, main, named
    root = ("", "text", False, False, False, ())
    while at < len(page):
        found = MARK.search(page, at)
        top = open_[-1] if open_ else root
        end = found.start() if found else len(page)
        if end > at and not top[3]:
            yield Token(top[1], page[at:end], top[2], top[4], top[5])
        if not found:
            return
        at = found.end()
        name = (found[2] or "").lower()
        if not name:
            continue
        if found[1]:
            depth = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == name), None)
            if depth is not None:
                del open_[depth:]
        elif name in RAW:
            close = re.compile(rf"</{name}[\s/>]", re.I).search(page, at)
            at = close.start() if close else len(page)
            open_.append((name, name, top[2], True, top[4], top[5]))
            continue
        elif name not in VOID and not found[3].endswith("/"):
            if name in BLOCKS and top[0] in CLOSED_BY_BLOCK:
                open_.pop()
                top = open_[-1] if open_ else root
            named = " ".join("".join(m) for m in NAMES.findall(found[3])).lower()
            words = set(re.split(r"[^a-z]+", named)) - {""}
            aside = top[2] or name in ASIDE
            named = (*top[5], at) if name not in WRAPPERS | OWN and names_aside(named) else top[5]
            kind = ".".join([name, *sorted(words)]) if name in BLOCKS or words else f"{top[1].partition(' ')[0]} {name}"
            open_.append((name, kind, aside, top[3] or name in HIDDEN, top[4] or name in MAIN, named))
        top = open_[-1] if open_ else root
        if not top[3]:
            yield Token(f"<{found[1]}{name}>", None, top[2], top[4], top[5])


def count_kinds(page: str) -> Counter:
    """How many words and tags of each kind lie inside (True) and outside (False) a page's marked article."""
    counts: Counter = Counter()
    for token in tokens(page):
        counts[token.kind, token.main and not token.aside] += len(token.text.split()) if token.text else 1
    return counts


def fit_weights(pages: DataFrame, html_col: str = "html", most: int = 2000) -> dict[str, float]:
    """Weights of words and tags, from pages that mark their article by ``<article>`` or ``<main>``.

    A word's weight is the log-odds that words of its kind lie inside the article;
    a tag's is the same, but negative always. ``most`` bounds the labelled pages,
    which are chosen by their digest; equal ones count once.
    """
    marked = pages.select(html_col).where(F.col(html_col).rlike(r"(?i)<(article|main)[\s>]"))
    labelled = bounded_sample(marked, most)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for rows in batches:
            for page in rows.column(0):
                total.update(count_kinds(page.as_py()))
        yield pa.RecordBatch.from_pydict(
            {"kind": [k for k, _ in total], "inside": [i for _, i in total], "n": list(total.values())},
            schema=pa.schema([("kind", pa.string()), ("inside", pa.bool_()), ("n", pa.int64())]),
        )

    counts = labelled.mapInArrow(run, "kind string, inside boolean, n long").groupBy("kind").agg(
        F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"), F.sum("n").alias("n")
    )
    weights = {}
    for kind, inside, n in counts.collect():  # as many as the labelled pages have
        odds = math.log((inside + 0.5) / (n - inside + 0.5))
        weights[kind] = min(-0.1, odds) if kind.startswith("<") else max(-8.0, min(8.0, odds))
    return weights


def extract(
    page: str | None, weights: dict[str, float], word: float = 1.0, tag: float = -0.5, aside: float = 0.05
) -> str:
    """The main text of a page: blocks joined by line feeds, white space within a block made one space.

    Scans the page once for the contiguous run of words and tags with the highest
    sum of weights, and leaves out menus, forms, notices and the like within it.
    Kinds without a weight count as ``word`` or ``tag``. Empty if no run scores above zero.
    """
    seen = tokens(page or "")
    best, first, last = 0.0, 0, 0
    total, start = 0.0, 0
    for i, token in enumerate(seen):
        if token.aside:  # left out below, so that a notice within an article only has to be bridged
            total -= aside * (len(token.text.split()) if token.text else 1)
        elif token.text is None:
            total += weights.get(token.kind, tag)
        else:
            total += weights.get(token.kind, word) * len(token.text.split())
        if total > best:
            best, first, last = total, start, i + 1
        if total <= 0:
            total, start = 0.0, i + 1
    blocks, held = [], []
    for token in [*seen[first:last], Token("<p>", None, False, False)]:
        if token.text is not None:
            if not token.aside:
                held.append(token.text)
        elif token.kind.strip("</>") in BLOCKS:
            if text := " ".join(html.unescape("".join(held)).split()):
                blocks.append(text)
            held = []
        elif token.kind == "<br>":
            held.append(" ")
    return "\n".join(blocks)


def main_texts(pages: DataFrame, html_col: str = "html", most_labelled: int = 2000) -> DataFrame:
    """``pages`` with ``text``, the main text of each page's markup, in place of the markup.

    Null or empty markup, and pages without an article, give an empty text. Pages of
    any length are read whole; repeated rows give equal texts. Weights come from
    the pages themselves (see ``fit_weights``).
    """
    weights = fit_weights(pages, html_col, most_labelled)
    kept = [c for c in pages.columns if c not in (html_col, "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            texts = pa.array([extract(page.as_py(), weights) for page in rows.column(len(kept))], pa.string())
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], texts], [*kept, "text"])

    rows = pages.select(*[F.col(f"`{c}`") for c in kept], html_col)
    schema = rows.drop(html_col).schema.add("text", "string")
    return rows.mapInArrow(run, schema)
