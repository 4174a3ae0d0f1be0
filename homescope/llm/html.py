"""Main text of web pages by boosted trees over the nodes of the document tree.

Each block of text is described by its length and links, by those of the
subtree around it, by its depth and siblings, and by the words in the tags and
attributes above it. A whole-tree decoding then turns the blocks' chances into
choices: a subtree is kept or dropped as one, unless its parts differ clearly.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homescope.llm.boosting import BoostedTrees

#: Pages and blocks that the trees are fitted on, at most, and what it costs to treat parts of a subtree differently.
SAMPLE, SAMPLE_BLOCKS, SWITCH = 1000, 400_000, 0.2
#: Pages handled at a time.
ROWS = 128
#: Numbers that describe a block; the last ``NAMED`` come from the words above it.
FEATURES, NAMED = 11, 2
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead title tr ul".split())
VOID = frozenset({"hr"})
#: Elements whose content is never text of the page.
SILENT = "script|style|noscript|template|textarea|select|svg|iframe|object"
#: Words in tags and attributes that tell main text from the rest.
CONTENT_WORDS = frozenset("article main content post entry story body text articlebody".split())
OTHER_WORDS = frozenset(
    "nav menu header footer aside sidebar side ad ads advert advertisement banner promo sponsor sponsored cookie notice "
    "consent popup modal form login subscribe newsletter comment comments reply replies disqus share social related "
    "recommended breadcrumb breadcrumbs pagination widget toolbar title head copyright legal tags button".split())
#: Words of parts that hold readers' comments, however deep the text in them lies.
REPLY_WORDS = frozenset("comment comments reply replies respond disqus discussion".split())
MAIN = frozenset({"article", "main"})


def _markup(attributes: str) -> re.Pattern[str]:
    """Markup from its ``<`` on. Each way to go on ends at the end of the page at the latest, so nothing is read twice."""
    return re.compile(
        rf"<!--.*?(?:-->|\Z)|<({SILENT})\b[^>]*+(?:>.*?(?:</\1\s*>|\Z)|\Z)"
        rf"|<(/?)([a-z][a-z0-9-]*+)({attributes})(>|\Z)|<[!?/][^>]*+(?:>|\Z)", re.I | re.S)


#: With quoted values, which may hold a ``>``; and for what follows a quote that nothing closes.
_QUOTED, _PLAIN = _markup(r"""(?:[^>"'=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+|["'])*+"""), _markup("[^>]*+")
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


@dataclass
class Node:
    """A block element, or (``text`` set) a run of text in one."""

    parent: int
    depth: int
    words: frozenset[str] = frozenset()
    text: str | None = None
    size: int = 0
    linked: int = 0
    children: list[int] = field(default_factory=list)


def _tags(page: str) -> Iterator[re.Match[str]]:
    """The markup of a page, in time that grows with its length only."""
    for tag in _QUOTED.finditer(page):
        if tag[3] and not tag[5]:  # a quote took in the rest of the page
            yield from _PLAIN.finditer(page, tag.start())
            return
        yield tag


def _add_up(nodes: list[Node]) -> list[Node]:
    for node in reversed(nodes[1:]):
        nodes[node.parent].size += node.size
        nodes[node.parent].linked += node.linked
    return nodes


def parse(page: str) -> list[Node]:
    """The tree of a page, parents before children and in page order. Broken markup closes what it must."""
    nodes, stack, names = [Node(-1, 0)], [0], [""]
    still_open = Counter(names)
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def flush() -> None:
        nonlocal linked
        if parts and (text := " ".join(html.unescape("".join(parts)).split())):
            nodes[stack[-1]].children.append(len(nodes))
            nodes.append(Node(stack[-1], len(stack), text=text, size=len(text), linked=min(linked, len(text))))
        parts.clear()
        linked = 0

    def read(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            linked += len(text) * in_link

    for tag in _tags(page):
        read(page[at:tag.start()])
        at = tag.end()
        if not (name := (tag[3] or "").lower()):
            continue
        if name == "a":
            in_link = not tag[2]
        elif name == "br":
            parts.append(" ")
        elif name in BLOCKS:
            flush()
            in_link = False
            if tag[2]:
                while still_open[name]:
                    stack.pop()
                    still_open[closed := names.pop()] -= 1
                    if closed == name:
                        break
                continue
            if names[-1] == "p" or names[-1] == name == "li":
                stack.pop()
                still_open[names.pop()] -= 1
            words = {name}
            if name not in ("html", "body"):  # what these are called says nothing about a part of the page
                words |= {w.lower() for value in _NAMES.findall(tag[4] or "")
                          for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", value)}
            nodes[stack[-1]].children.append(len(nodes))
            nodes.append(Node(stack[-1], len(stack), frozenset(words)))
            if name not in VOID:
                stack.append(len(nodes) - 1)
                names.append(name)
                still_open[name] += 1
    read(page[at:])
    flush()
    return _add_up(nodes)


def features(nodes: list[Node]) -> tuple[list[int], np.ndarray]:
    """The text nodes and a row of features for each."""
    content, other, reply = [0.0] * len(nodes), [0.0] * len(nodes), [False] * len(nodes)
    for k, node in enumerate(nodes):  # the nearer the word above, the higher its value
        if k:
            content[k], other[k] = content[node.parent] * 0.5, other[node.parent] * 0.5
            reply[k] = reply[node.parent] or bool(node.words & REPLY_WORDS)
        content[k] = 1.0 if node.words & CONTENT_WORDS - {"body"} else content[k]
        other[k] = 1.0 if node.words & OTHER_WORDS else other[k]
    rows, texts, seen, whole = [], [], 0, max(nodes[0].size, 1)
    for k, node in enumerate(nodes):
        if node.text is None:
            continue
        above = nodes[node.parent]
        around = nodes[above.parent] if above.parent >= 0 else above
        texts.append(k)
        rows.append((
            np.log1p(node.size), node.linked / node.size, np.log1p(around.size / max(len(around.children), 1)),
            around.linked / max(around.size, 1), around.size / whole, node.depth, np.log1p(len(around.children)),
            seen / whole, sum(map(node.text.count, ".,;:!?")) / node.size, content[k] - other[k], reply[k]))
        seen += node.size
    return texts, np.array(rows, float).reshape(-1, FEATURES)


def _known(nodes: list[Node]) -> list[int]:
    """1 for nodes under an ``article`` or ``main`` element, 0 under words of other parts, else -1; the nearest decides."""
    state = [-1] * len(nodes)
    for k, node in enumerate(nodes[1:], 1):
        state[k] = 0 if node.words & OTHER_WORDS else 1 if node.words & MAIN else state[node.parent]
    return state


def _arranged(nodes: list[Node], order: list[int]) -> list[Node]:
    """A page of the nodes in ``order``; what is left out hands its children to the element above it."""
    place, page = {old: new for new, old in enumerate(order)}, []
    for k in order:
        node, up = nodes[k], nodes[k].parent
        while up >= 0 and up not in place:
            up = nodes[up].parent
        parent = place.get(up, -1)
        if parent >= 0:
            page[parent].children.append(len(page))
        page.append(Node(parent, page[parent].depth + 1 if page else 0, node.words, node.text,
                         *((node.size, node.linked) if node.text else ())))
    return _add_up(page)


def other_layouts(nodes: list[Node], state: list[int], replies: list[str], number: int) -> Iterator[tuple[list[Node], list[int]]]:
    """A labelled page laid out as other sites do, with the labels of its nodes.

    With its main text straight in the body, with nothing else in it, and with
    ``replies`` as readers' comments, inside the article or after it by turns of
    ``number``; each also as a short page. Pages without an article give none.
    """
    main = next((k for k, node in enumerate(nodes) if node.words & MAIN), None)
    if main is None:
        return
    size = len(nodes)
    end = next((k for k in range(main + 1, size) if nodes[k].depth <= nodes[main].depth), size)
    word = sorted(REPLY_WORDS)[number // 2 % len(REPLY_WORDS)]
    nodes = nodes + [Node(main if number % 2 else nodes[main].parent, 0, frozenset({"div", word}))]
    for text in replies:
        nodes += [Node(size, 0, frozenset({"p"})), Node(len(nodes), 0, text=text, size=len(text))]
    state = state + [0] * (len(nodes) - size)
    discussed = [*range(end), *range(size, len(nodes)), *range(end, size)]
    told = [k for k in range(size) if nodes[k].text and state[k] == 1][2 + number % 3:]
    late = {*told, *(nodes[k].parent for k in told if len(nodes[nodes[k].parent].children) == 1)}
    loose = lambda order: [k for k in order if not nodes[k].words & MAIN]
    bare = [k for k in loose(range(size)) if state[k] == 1 or nodes[k].words & {"html", "body"} or not k]
    for order in (loose(range(size)), bare, discussed, loose(discussed)):
        for some in (order, [k for k in order if k not in late]):
            yield _arranged(nodes, some), [state[k] for k in some]


def labelled_blocks(pages: Iterable[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features and labels of the blocks of ``pages``, each page in several layouts.

    Blocks of the page as it is count twice, once without the words above them,
    so that pages which name nothing can be judged by their shape. The comments
    are paragraphs of the page before.
    """
    replies: list[str] = []
    for number, page in enumerate(pages):
        nodes = parse(page)
        state = _known(nodes)
        for layout, known in [(nodes, state), *other_layouts(nodes, state, replies, number)]:
            texts, found = features(layout)
            label = np.array([known[k] for k in texts], int)
            yield found[label >= 0], label[label >= 0]
            if layout is nodes:
                found[:, -NAMED:] = 0
                yield found[label >= 0], label[label >= 0]
        replies = [node.text for node, known in zip(nodes, state) if node.text and known == 1][-1 - number % 5:]


def decode(nodes: list[Node], texts: list[int], margin: np.ndarray) -> list[int]:
    """The text nodes to keep: the best consistent choice for the whole tree."""
    keep, drop, best = (np.zeros(len(nodes)) for _ in range(3))
    keep[texts], drop[texts] = -np.logaddexp(0, -margin), -np.logaddexp(0, margin)
    choice = np.zeros(len(nodes), np.int8)  # 0: drop all below, 1: keep all below, 2: as each child says
    for k in range(len(nodes) - 1, -1, -1):
        options = (drop[k], keep[k], best[k] - SWITCH if nodes[k].children else -np.inf)
        choice[k] = int(np.argmax(options))
        best[k] = options[choice[k]]
        if k:
            up = nodes[k].parent
            keep[up], drop[up], best[up] = keep[up] + keep[k], drop[up] + drop[k], best[up] + best[k]
    for k in range(1, len(nodes)):
        if choice[nodes[k].parent] != 2:
            choice[k] = choice[nodes[k].parent]
    return [k for k in texts if choice[k] == 1]


def fit_extractor(pages: DataFrame, html_col: str = "html") -> BoostedTrees:
    """Trees fitted on the blocks of at most ``SAMPLE`` pages (``SAMPLE_BLOCKS`` blocks), labelled where markup names its parts."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found, label in labelled_blocks(value.as_py() for value in batch.column(0)):
                block = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), FEATURES).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([block, pa.array(label, pa.int32())], ["block", "label"])

    some = pages.select(F.col(html_col).cast("string").alias("html")).where("html IS NOT NULL")
    share = min(1.0, 2 * SAMPLE / max(some.count(), 1))
    rows = some.sample(share, seed=11).limit(SAMPLE).mapInArrow(describe, "block array<double>, label int").limit(SAMPLE_BLOCKS).toArrow()
    blocks = rows.column("block").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return BoostedTrees().fit(blocks.reshape(-1, FEATURES), rows.column("label").to_numpy())


def main_texts(pages: list[str | None], trees: BoostedTrees) -> list[str]:
    """For each page its kept blocks, joined by one space."""
    trees_of = [parse(page or "") for page in pages]
    found = [features(nodes) for nodes in trees_of]
    margins = trees.margin(np.concatenate([f for _, f in found])) if found else np.zeros(0)
    parts = np.split(margins, np.cumsum([len(texts) for texts, _ in found])[:-1])
    return [" ".join(nodes[k].text for k in decode(nodes, texts, margin))
            for nodes, (texts, _), margin in zip(trees_of, found, parts)]


def extract_main_text(pages: DataFrame, trees: BoostedTrees, html_col: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` (code points) of every page; null and textless pages have an empty text.

    Pages of any length are read whole, in time that grows with their length.
    Markup that is never closed ends with the page.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                texts = main_texts(batch.column(2).to_pylist(), trees)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col(html_col).cast("string")).mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")
