"""The main text of web pages, by a recurrent network that labels every block of a page.

Each block enters as a vector: the names of the elements around it, its hashed words, its length and its share of
links. A long short-term memory reads the page's blocks forwards and another one backwards, so each block is judged by all that stands
around it. The blocks labelled as main text are joined.

Nobody labels pages by hand here. The network learns from a bounded sample of the pages at hand: as they are, where elements such as
``article`` or ``nav`` say what a block is, and taken apart and set again in layouts drawn at random, whose parts are known.
"""

from __future__ import annotations

import pickle
import random
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiscope.llm.html_blocks import Block, blocks, element_names
from regiscope.llm.textarrays import slices, span_hashes, text_bytes, words
from regiscope.sources.tables import read_table

#: Pages to learn from, chosen by a hash, of at most so many characters each.
TRAINING_PAGES = 300
TRAINING_CHARS = 40_000
STEPS, BATCH, RATE = 240, 24, 0.02
PATH_BITS, WORD_BITS, STATE = 10, 5, 12
INPUTS = (1 << PATH_BITS) + (1 << WORD_BITS) + 3
#: Blocks that are put in vectors at a time, so that a page of any length takes little memory.
PORTION = 4096

#: Elements that hold an article, and by purpose those that don't, as pages on the web write them.
MAIN = ("article", "main", 'div class="content"', 'div id="main-content"', 'div class="article-body"', 'div class="post"', 'div class="entry-content"', 'section class="story text"', 'div class="post-body"')
OTHER = {
    "menu": ("nav", 'ul class="menu"', 'div class="navbar"', 'div id="navigation"', 'div class="breadcrumbs"', 'ul class="nav links"', 'div class="toc"'),
    "header": ("header", 'div id="header"', 'div class="site-header"', 'div class="masthead"', 'div class="topbar"', 'div class="logo"'),
    "footer": ("footer", 'div id="footer"', 'div class="site-footer"', 'div class="copyright"', 'div class="legal"', 'div class="imprint"'),
    "sidebar": ("aside", 'div class="sidebar"', 'div id="sidebar"', 'div class="widget"', 'div class="related"', 'div class="recommended"', 'div class="popular"', 'div class="share social"', 'div class="tags"'),
    "notice": ('div class="cookie-notice"', 'div class="cookie-banner"', 'div id="consent"', 'div class="notice"', 'div class="alert"', 'div class="popup"', 'div class="modal"', 'dialog', 'div class="gdpr privacy"', 'div role="alert"'),
    "advert": ('div class="ad"', 'div class="ads"', 'div class="advert"', 'div class="advertisement"', 'div class="sponsored"', 'div class="promo"', 'div id="banner"', 'aside class="ad"', 'ins class="adsbygoogle"'),
    "form": ("form", 'form class="search"', 'div class="newsletter"', 'form class="login"', 'div class="subscribe"', 'form id="signup"'),
    "comments": ('section id="comments"', 'div class="comments"', 'ol class="comment-list"', 'div class="comment"', 'section class="reader-comments"', 'div class="replies"', 'div id="disqus"', 'div class="discussion"'),
}
_AROUND = ("", 'div class="wrapper"', 'div class="container"', 'div id="page"', 'div class="row col"')


def _names(element: str) -> tuple[str, ...]:
    tag, _, more = element.partition(" ")
    return element_names(tag, more) if tag else ()


def marked(block: Block) -> float:
    """1 for main text and 0 for the rest where the elements around a block say so, else not a number."""
    around = set(block.path)
    other = any(around >= set(_names(element)) for kind, elements in OTHER.items() for element in elements if (kind, element) != ("header", "header"))
    if other or "<header>" in around and "<article>" not in around:
        return 0.0
    return 1.0 if around & {"<article>", "<main>"} else float("nan")


def compose(rnd: random.Random, texts: list[str]) -> list[tuple[Block, float]]:
    """A made-up page: the texts in parts of a layout drawn at random, each block with its label."""
    around, page = ("<html>", "<body>", *_names(rnd.choice(_AROUND))), []

    def add(path: tuple[str, ...], text: str, linked: bool, label: float) -> None:
        page.append((Block(text, tuple(dict.fromkeys(path + ("<a>",) * linked)), float(linked)), label))

    def short() -> str:
        text = rnd.choice(texts).split()
        at = rnd.randrange(len(text))
        return " ".join(text[at:at + rnd.choice([1, 2, 3, 8, 20])])

    def part(kind: str, above: tuple[str, ...]) -> None:
        path = (*above, *_names(rnd.choice(OTHER[kind])))
        inner = ("<ul>", "<li>") if kind == "menu" else ((), ("<p>",), ("<div>",), ("<h3>",), ("<ul>", "<li>"), ("<article>", "<p>"))[rnd.randrange(6 if kind == "comments" else 5)]
        for _ in range(rnd.choice([1, 1, 2, 4, 7])):
            long = kind in ("comments", "advert", "sidebar", "notice") and rnd.random() < 0.4
            add(path + inner, rnd.choice(texts) if long else short(), kind == "menu" or rnd.random() < 0.3, 0.0)

    def parts(kinds: list[str]) -> None:
        for kind in rnd.sample(kinds, rnd.randrange(5)):
            part(kind, around)

    parts(["header", "menu", "advert", "notice", "sidebar", "form"])
    main = (*around, *_names(rnd.choice(MAIN)))
    for number in range(rnd.randrange(1, 14)):
        inner = "<h1>" if number == 0 and rnd.random() < 0.7 else rnd.choice(["<p>", "<p>", "<p>", "<p>", "<h2>", "<li>", "<blockquote>", "<td>", "<pre>"])
        add((*main, inner), short() if inner.startswith("<h") or rnd.random() < 0.15 else rnd.choice(texts), rnd.random() < 0.05, 1.0)
        if rnd.random() < 0.08:
            part(rnd.choice(["advert", "sidebar", "form", "notice"]), main)
    if rnd.random() < 0.4:
        part("comments", main if rnd.random() < 0.5 else around)
    parts(["footer", "menu", "advert", "notice", "sidebar", "form", "comments"])
    return page


class Features:
    """Vectors of a list of blocks, made for any choice of them."""

    def __init__(self, found: list[Block]):
        paths = {path: number for number, path in enumerate(dict.fromkeys(block.path for block in found))}
        self.path = np.array([paths[block.path] for block in found], np.int64)
        self.named = [np.unique(np.array([zlib.crc32(name.encode()) >> (32 - PATH_BITS) for name in path], np.int64)) for path in paths]
        data, offsets = text_bytes(pa.array([block.text for block in found], pa.large_string()))
        self.words, sizes = np.zeros((len(found), 1 << WORD_BITS), np.float32), []
        for a, b in slices(offsets):
            body = data[offsets[a]:offsets[b]]
            starts, ends, of_block = words(body, offsets[a:b + 1] - offsets[a])
            bucket = (span_hashes(body, starts, ends) >> np.uint64(64 - WORD_BITS)).astype(np.int64)
            sizes.append(np.diff(of_block))
            count = np.bincount(np.repeat(np.arange(b - a), sizes[-1]) << WORD_BITS | bucket, minlength=(b - a) << WORD_BITS).reshape(b - a, -1)
            self.words[a:b] = count / np.maximum(np.linalg.norm(count, axis=1, keepdims=True), 1)
        self.size = np.log1p(np.concatenate([np.zeros(0), *sizes])) / 4
        self.linked = np.array([block.linked for block in found])

    def of(self, chosen: np.ndarray) -> np.ndarray:
        """Vectors of the chosen blocks; a negative number gives zeros."""
        x = np.zeros((len(chosen), INPUTS), np.float32)
        real = np.flatnonzero(chosen >= 0)
        chosen = chosen[real]
        for path in np.unique(self.path[chosen]):
            x[np.ix_(real[self.path[chosen] == path], self.named[path])] = 1
        x[real, 1 << PATH_BITS:-3] = self.words[chosen]
        x[real, -3], x[real, -2], x[real, -1] = self.size[chosen], self.linked[chosen], 1
        return x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _run(x: np.ndarray, inner: np.ndarray, h: np.ndarray, c: np.ndarray) -> tuple[list, np.ndarray, np.ndarray]:
    """One direction over ``x`` (step, page, gates): the gates and states of each step, and the last states."""
    seen = []
    for z in x:
        z = z + h @ inner
        gates, new = _sigmoid(z[:, :3 * STATE]), np.tanh(z[:, 3 * STATE:])
        i, f, o = gates[:, :STATE], gates[:, STATE:2 * STATE], gates[:, 2 * STATE:]
        before, h_before, c = c, h, f * c + i * new
        squashed = np.tanh(c)
        h = o * squashed
        seen.append((i, f, o, new, before, squashed, h_before, h))
    return seen, h, c


def _back(seen: list, slope: np.ndarray, inner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the gates' inputs and of the recurrent weights, from those of each step's state."""
    gates, weights = np.zeros((len(seen), slope.shape[1], 4 * STATE), np.float32), np.zeros_like(inner)
    dh, dc = np.zeros_like(slope[0]), np.zeros_like(slope[0])
    for t in range(len(seen) - 1, -1, -1):
        i, f, o, new, before, squashed, h_before, _ = seen[t]
        dh = dh + slope[t]
        dc = dc + dh * o * (1 - squashed**2)
        gates[t] = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new**2)], 1)
        weights += h_before.T @ gates[t]
        dh, dc = gates[t] @ inner.T, dc * f
    return gates, weights


def _grid(lengths: np.ndarray, first: np.ndarray, backwards: bool) -> np.ndarray:
    """Block numbers by step and page; pages that end earlier are filled up with -1."""
    step = np.arange(lengths.max())[:, None]
    return np.where(step < lengths, first + (lengths - 1 - step if backwards else step), -1)


def _start(rnd: np.random.Generator) -> dict[str, np.ndarray]:
    model = {}
    for side in ("forwards", "backwards"):
        model[f"{side} inputs"] = rnd.normal(0, 0.1, (INPUTS, 4 * STATE)).astype(np.float32)
        model[f"{side} inputs"][-1, STATE:2 * STATE] = 1  # remember at first
        model[f"{side} states"] = rnd.normal(0, 0.2, (STATE, 4 * STATE)).astype(np.float32)
        model[f"{side} out"] = rnd.normal(0, 0.3, STATE).astype(np.float32)
    return model | {"bias": np.zeros(1, np.float32)}


def label(model: dict[str, np.ndarray], pages: list[list[Block]]) -> list[np.ndarray]:
    """For each page, the log-odds of its blocks to be main text."""
    lengths = np.array([len(page) for page in pages], np.int64)
    first = np.cumsum(lengths) - lengths
    features = Features([block for page in pages for block in page])
    odds = np.full(lengths.sum(), model["bias"][0], np.float32)
    order = np.argsort(lengths, kind="stable")
    order = order[lengths[order] > 0]
    for a in range(0, len(order), 256):
        group = order[a:a + 256]
        for side in ("forwards", "backwards"):
            grid = _grid(lengths[group], first[group], side == "backwards")
            h = c = np.zeros((len(group), STATE), np.float32)
            step = max(1, PORTION // len(group))
            for t in range(0, len(grid), step):
                places = grid[t:t + step]
                x = (features.of(places.ravel()) @ model[f"{side} inputs"]).reshape(*places.shape, -1)
                seen, h, c = _run(x, model[f"{side} states"], h, c)
                real = places >= 0
                odds[places[real]] += (np.stack([s[-1] for s in seen]) @ model[f"{side} out"])[real]
    return np.split(odds, np.cumsum(lengths)[:-1]) if len(pages) else []


def fit(pages: list[list[Block]], steps: int = STEPS) -> dict[str, np.ndarray]:
    """Train on pages: half of each batch as they are, half composed of their texts. The same pages give the same network."""
    rnd, layouts = np.random.default_rng(7), random.Random(7)
    model = _start(rnd)
    pages = [page for page in pages if page]
    texts = [block.text for page in pages for block in page if len(block.text) > 20] or ["text"]
    own = [[(block, marked(block)) for block in page] for page in pages]
    speed, power = {k: np.zeros_like(v) for k, v in model.items()}, {k: np.zeros_like(v) for k, v in model.items()}
    for number in range(1, steps + 1):
        batch = [layouts.choice(own) if own and n % 2 else compose(layouts, texts) for n in range(BATCH)]
        lengths = np.array([len(page) for page in batch])
        first = np.cumsum(lengths) - lengths
        features, wanted = Features([block for page in batch for block, _ in page]), np.array([value for page in batch for _, value in page], np.float32)
        odds, runs = np.full(len(wanted), model["bias"][0]), {}
        for side in ("forwards", "backwards"):
            grid = _grid(lengths, first, side == "backwards")
            x = features.of(grid.ravel())
            x[:, :-3] *= rnd.random((len(x), INPUTS - 3), np.float32) > 0.15  # no single name decides
            zero = np.zeros((len(batch), STATE), np.float32)
            seen, _, _ = _run((x @ model[f"{side} inputs"]).reshape(*grid.shape, -1), model[f"{side} states"], zero, zero)
            states = np.stack([s[-1] for s in seen])
            odds[grid[grid >= 0]] += (states @ model[f"{side} out"])[grid >= 0]
            runs[side] = grid, x, seen, states
        error = np.where(np.isnan(wanted), 0, _sigmoid(odds) - np.nan_to_num(wanted)).astype(np.float32) / len(batch)
        slopes = {"bias": error.sum(keepdims=True)}
        for side, (grid, x, seen, states) in runs.items():
            at = np.where(grid >= 0, error[grid], 0)
            slopes[f"{side} out"] = np.einsum("tps,tp->s", states, at)
            gates, slopes[f"{side} states"] = _back(seen, at[:, :, None] * model[f"{side} out"], model[f"{side} states"])
            slopes[f"{side} inputs"] = x.T @ gates.reshape(len(x), -1)
        rate = RATE * min(1, 2 * (1 - number / (steps + 1)))
        for name, slope in slopes.items():
            speed[name] = 0.9 * speed[name] + 0.1 * slope
            power[name] = 0.99 * power[name] + 0.01 * slope**2
            model[name] = (model[name] - rate * (speed[name] / (1 - 0.9**number)) / (np.sqrt(power[name] / (1 - 0.99**number)) + 1e-6)).astype(np.float32)
    return model


def train(pages: DataFrame, html_col: str = "html") -> dict[str, np.ndarray]:
    """Fit the network, in one task, on at most ``TRAINING_PAGES`` of ``pages``. Without pages it learns from layouts alone."""
    usable = pages.select(F.col(html_col).alias("html")).where(F.length("html").between(1, TRAINING_CHARS))
    chosen = usable.orderBy(F.xxhash64("html"), "html").limit(TRAINING_PAGES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [blocks(page) for batch in batches for page in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_pydict({"model": pa.array([pickle.dumps(fit(found))], pa.binary())})

    return pickle.loads(chosen.coalesce(1).mapInArrow(run, "model binary").first()["model"])


def extract_main_text(pages: DataFrame, model: dict[str, np.ndarray], html_col: str = "html", out_col: str = "text") -> DataFrame:
    """Append ``out_col``, the blocks of main text with an empty line between them; a column of that name is replaced.

    A null or empty page, or one without main text, gives an empty text. All other columns and rows, repeated ones too, stay.
    """
    sent = pages.sparkSession.sparkContext.broadcast(model)  # of a fixed size
    names = pages.columns
    keep = [name for name in names if name != out_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(names.index(html_col))
            for a, b in slices(text_bytes(column)[1]):
                found = [blocks(page) for page in column[a:b].to_pylist()]
                texts = ["\n\n".join(block.text for block, value in zip(page, odds, strict=True) if value >= 0) for page, odds in zip(found, label(sent.value, found), strict=True)]
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([*(part.column(names.index(name)) for name in keep), pa.array(texts, pa.string())], [*keep, out_col])

    return pages.mapInArrow(run, T.StructType([*(pages.schema[name] for name in keep), T.StructField(out_col, T.StringType())]))


def main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, train(pages)).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
