"""Main text of web pages: a recurrent network labels every block of a page as article or not.

A page is cut into blocks, the runs of text between block-level tags. Each block becomes a
vector: learned embeddings of the tags, classes and ids on its path, of its hashed words, and
its length and share of linked text. A bidirectional LSTM reads the page's blocks in both
directions, so each label depends on the whole page. The network is written in numpy and
trained once per process on page layouts drawn from a small grammar (``layout_page``).
"""

from __future__ import annotations

import html
import random
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose content is never text of the page. Browsers read the raw ones as plain characters up to
# their end tag; the others hold tags, and also end with an element around them.
RAW = "script|style|noscript|textarea|iframe"
UNREAD = frozenset("head title template svg select button object canvas".split())
# A tag, comment or quoted value that never ends goes on to the end of the page. Quotes count only behind "=".
VALUE = "=\\s*+(?:\"[^\"]*+(?:\"|\\Z)|'[^']*+(?:'|\\Z))"
TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:{VALUE}|[^>])*+)(?:>|\Z)", re.S | re.I)
IN_HEAD = frozenset("title meta link base basefont bgsound noframes template".split())
# Drawings and formulas: "/>" ends their elements, and a tag of the page's own ends them, unless in one of HOSTS.
FOREIGN = frozenset(["svg", "math"])
HOSTS = frozenset("foreignobject desc title annotation-xml mi mo mn ms mtext".split())
PAGE_OWN = frozenset("article aside b big blockquote body br center code dd div dl dt em embed footer h1 h2 h3 h4 h5 h6 head header hr i img li main menu nav nobr ol p pre ruby s section small span strong strike sub sup table tt u ul var".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that leave the block around them open.
WITHIN = INLINE | UNREAD | FOREIGN
# Elements that an opening tag of the same kind closes.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

PATH_SLOTS, WORD_SLOTS = 2048, 1024
PATH_DIM, WORD_DIM, HIDDEN = 16, 6, 16
PATH_ENDS = 32  # outermost and innermost elements whose names make a block's path
GROUP_BLOCKS = 4096  # blocks read together, all pages being as long as the longest


@lru_cache(maxsize=1 << 18)
def _slot(word: str, slots: int) -> int:
    return zlib.crc32(word.encode("utf-8", "surrogatepass")) % slots


def page_blocks(page: str) -> list[tuple[str, tuple[str, ...], float]]:
    """(text, names on the tag path, share of characters in links) of every non-empty block."""
    blocks, stack, pieces, linked, at = [], [], [], 0, 0
    links = unread = foreign = 0  # open elements of these kinds
    opened: Counter[str] = Counter()

    def close_block() -> None:
        nonlocal pieces, linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            ends = stack if len(stack) <= 2 * PATH_ENDS else stack[:PATH_ENDS] + stack[-PATH_ENDS:]
            path = tuple(name for tag, names in ends if tag not in WITHIN for name in names)
            blocks.append((text, path, min(1.0, linked / len(text))))
        pieces, linked = [], 0

    def leave(depth: int) -> None:
        nonlocal links, unread, foreign
        for tag, _ in stack[depth:]:
            links -= tag == "a"
            unread -= tag in UNREAD
            foreign -= tag in FOREIGN
            opened[tag] -= 1
        del stack[depth:]

    def add(text: str) -> None:
        nonlocal linked
        if unread and stack[-1][0] == "head" and text.strip():
            leave(len(stack) - 1)
        if text and not unread:
            pieces.append(text)
            linked += len(text.strip()) if links else 0

    def end_before(tag: str) -> None:
        """Leave a drawing, formula or head without an end tag if ``tag`` cannot stand in it."""
        if foreign and tag in PAGE_OWN:
            inner = next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] in FOREIGN or stack[i][0] in HOSTS)
            if stack[inner][0] in FOREIGN:
                leave(inner)
        if unread and tag not in IN_HEAD:
            inner = len(stack) - 1 - (stack[-1][0] == "title")
            if inner >= 0 and stack[inner][0] == "head":
                leave(inner)

    for found in TOKEN.finditer(page):
        add(page[at : found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if found[2]:
            depth = next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag) if opened[tag] > 0 else None
            if tag not in WITHIN and not ((unread or foreign) and any(t in UNREAD or t in FOREIGN for t, _ in stack[:depth])):
                close_block()
            if depth is not None:
                leave(depth)
            continue
        if unread or foreign:
            end_before(tag)
        if tag not in WITHIN and not unread and not foreign:
            close_block()
        if tag in VOID or ((foreign or tag in FOREIGN) and found[4].endswith("/")):
            continue
        if tag in SELF_CLOSING:
            inner = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] not in INLINE), None)
            if inner is not None and stack[inner][0] == tag:
                leave(inner)
        words = [w for m in NAMED.finditer(found[4] or "") for w in re.split(r"[\s_-]+", (m[1] or m[2] or m[3] or "").lower()) if w]
        stack.append((tag, (tag, *("." + w for w in words))))
        links += tag == "a"
        unread += tag in UNREAD
        foreign += tag in FOREIGN
        opened[tag] += 1
    add(page[at:])
    close_block()
    return blocks


class BlockLabeller:
    """Bidirectional LSTM over the blocks of a page; ``p`` holds its parameters."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        width = PATH_DIM + WORD_DIM + 2
        self.p = {"path": rng.normal(0, 0.3, (PATH_SLOTS, PATH_DIM)), "word": rng.normal(0, 0.1, (WORD_SLOTS, WORD_DIM)), "out": rng.normal(0, 0.3, 2 * HIDDEN + width), "bias": np.zeros(1)}
        for side in "fb":
            self.p["w" + side] = rng.normal(0, 0.25, (width + HIDDEN, 4 * HIDDEN))
            self.p["c" + side] = np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN)

    def inputs(self, pages: list[list]) -> tuple:
        """Padded index arrays of a batch of pages."""
        cells = [(i, t, *block) for i, blocks in enumerate(pages) for t, block in enumerate(blocks)]
        row = np.array([c[0] for c in cells]), np.array([c[1] for c in cells])
        path = [[_slot(n, PATH_SLOTS) for n in c[3]] or [0] for c in cells]
        word = [[_slot(w.lower(), WORD_SLOTS) for w in c[2].split()] for c in cells]
        extra = np.array([[np.log1p(len(c[2])) / 5 - 0.8, c[4]] for c in cells])
        return row, path, word, extra, (len(pages), max(map(len, pages)))

    def forward(self, batch: tuple, keep: bool = True) -> tuple[np.ndarray, dict]:
        """The log odds of every block, and what ``gradients`` needs if that is to be kept."""
        (i, t), path, word, extra, (n, length) = batch
        spread = lambda lists: (np.concatenate(lists), np.repeat(np.arange(len(lists)), sizes := np.array([len(x) for x in lists])), np.cumsum(sizes) - sizes, sizes)
        bags = {"path": spread(path), "word": spread(word)}
        x = np.concatenate([np.add.reduceat(self.p[k][s], at) / (size[:, None] if k == "word" else 2.0) for k, (s, _, at, size) in bags.items()] + [extra], axis=1)
        grid = np.zeros((length, n, x.shape[1]))
        grid[t, i] = x
        real = np.zeros((length, n, 1))
        real[t, i] = 1
        state, trace = {}, {}
        for side, order in (("f", range(length)), ("b", range(length - 1, -1, -1))):
            h, c = np.zeros((n, HIDDEN)), np.zeros((n, HIDDEN))
            out, steps = np.zeros((length, n, HIDDEN)), {}
            for k in order:
                z = np.concatenate([grid[k], h], axis=1)
                g = z @ self.p["w" + side] + self.p["c" + side]
                gates = 1 / (1 + np.exp(-np.clip(g[:, : 3 * HIDDEN], -30, 30)))
                a, f, o = np.split(gates, 3, axis=1)
                u = np.tanh(g[:, 3 * HIDDEN :])
                before, c = c, (f * c + a * u) * real[k]
                shown = np.tanh(c)
                h = o * shown
                out[k] = h
                if keep:
                    steps[k] = (z, a, f, o, u, before, shown)
            state[side], trace[side] = out, (steps, list(order))
        top = np.concatenate([state["f"][t, i], state["b"][t, i], x], axis=1)
        logits = top @ self.p["out"] + self.p["bias"]
        return logits, {"top": top, "trace": trace, "bags": bags, "real": real, "grid": grid}

    def gradients(self, batch: tuple, labels: np.ndarray) -> dict:
        """Gradients of the mean logistic loss, by backpropagation through both directions."""
        (i, t), _, _, _, (n, length) = batch
        logits, kept = self.forward(batch)
        error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels) / len(labels)
        grads = {"out": kept["top"].T @ error, "bias": np.array([error.sum()])}
        down = error[:, None] * self.p["out"]
        dx = np.zeros_like(kept["grid"])
        dx[t, i] += down[:, 2 * HIDDEN :]
        for j, side in enumerate("fb"):
            steps, order = kept["trace"][side]
            above = np.zeros((length, n, HIDDEN))
            above[t, i] = down[:, j * HIDDEN : (j + 1) * HIDDEN]
            dw, db = np.zeros_like(self.p["w" + side]), np.zeros(4 * HIDDEN)
            dh, dc = np.zeros((n, HIDDEN)), np.zeros((n, HIDDEN))
            for k in reversed(order):
                z, a, f, o, u, before, shown = steps[k]
                dh = dh + above[k]
                dc = (dc + dh * o * (1 - shown**2)) * kept["real"][k]
                dg = np.concatenate([dc * u * a * (1 - a), dc * before * f * (1 - f), dh * shown * o * (1 - o), dc * a * (1 - u**2)], axis=1)
                dw += z.T @ dg
                db += dg.sum(axis=0)
                dz = dg @ self.p["w" + side].T
                dx[k] += dz[:, :-HIDDEN]
                dh, dc = dz[:, -HIDDEN:], dc * f
            grads["w" + side], grads["c" + side] = dw, db
        cells = dx[t, i]
        for name, part in (("path", cells[:, :PATH_DIM]), ("word", cells[:, PATH_DIM : PATH_DIM + WORD_DIM])):
            slots, owner, _, sizes = kept["bags"][name]
            grads[name] = np.zeros_like(self.p[name])
            np.add.at(grads[name], slots, (part / (sizes[:, None] if name == "word" else 2.0))[owner])
        return grads

    def is_article(self, pages: list[list]) -> list[np.ndarray]:
        """Per page, a boolean for each of its blocks. Pages of like length are read together."""
        answers: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i in range(len(pages)) if pages[i]), key=lambda i: len(pages[i]))
        while order:
            # The longest of the first n pages is the n-th.
            size = max([1] + [n for n in range(1, 65) if n <= len(order) and n * len(pages[order[n - 1]]) <= GROUP_BLOCKS])
            group, order = order[:size], order[size:]
            labels = self.forward(self.inputs([pages[i] for i in group]), keep=False)[0] > 0
            ends = np.cumsum([len(pages[i]) for i in group])
            for i, part in zip(group, np.split(labels, ends[:-1])):
                answers[i] = part
        return answers


# Containers that a layout may use, with the names that sites commonly give them.
ARTICLE_TAGS = ["article", "main", 'div class="content"', 'div id="content"', 'div class="post-body"', 'div class="entry-content"', 'section class="article"', 'div class="story text"', 'div role="main"', 'div class="article-body"']
ASIDE_TAGS = ["nav", "header", "footer", "aside", "form", 'div class="ad"', 'div class="ads"', 'div class="advert"', 'div class="sponsored"', 'div class="promo banner"', 'div class="cookie notice"', 'div class="alert"', 'div class="notice"', 'div id="comments"', 'section class="comments"', 'div class="comment"', 'ul class="menu"', 'div class="sidebar"', 'div class="related"', 'div class="share social"', 'div class="breadcrumb"', 'div class="newsletter subscribe"', 'div class="login"', 'div id="footer"', 'div id="header"', 'div class="nav"', 'div class="widget"', 'div class="popup modal"', 'div class="consent"']


def layout_page(rng: random.Random) -> tuple[str, list[int]]:
    """A made-up page and the label of each of its blocks, 1 for text of the article."""
    labels: list[int] = []
    syllables = "the re on an er in ti es or st en at ed nd ha le que ou la de ung ich ci ado".split()
    words = lambda n: " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 4))) for _ in range(n))

    unknown = lambda: "-".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 3))) for _ in range(rng.randint(1, 3)))

    def aside() -> str:
        tag = rng.choice(ASIDE_TAGS)
        kind = rng.random()
        if kind < 0.4:
            n = rng.randint(1, 8)
            inner = "<ul>" + "".join(f'<li><a href="/{k}">{words(rng.randint(1, 3))}</a></li>' for k in range(n)) + "</ul>"
        elif kind < 0.7:
            n, inner = 1, rng.choice(["", "&copy; "]) + words(rng.randint(1, 30))
        else:
            n = rng.randint(1, 4)
            inner = "".join(f"<p>{words(rng.randint(1, 40))}</p>" for _ in range(n))
        labels.extend([0] * n)
        return f"<{tag}>{inner}</{tag.split()[0]}>"

    def article() -> str:
        parts = []
        if rng.random() < 0.7:
            labels.append(1)
            parts.append(f"<h1>{words(rng.randint(1, 12))}</h1>")
        unwanted = rng.choice([0, 0, 0.06, 0.3])
        for _ in range(rng.choice([1, 2, 3, 5, 8, 13, 30])):
            if rng.random() < unwanted:
                parts.append(aside())
            labels.append(1)
            kind = rng.choice(["p", "p", "p", "p", "h2", "li", "blockquote", "div", "pre", "td"])
            text = words(rng.choice([1, 1, 3, 10, 40, 90]))
            parts.append({"li": f"<ul><li>{text}</li></ul>", "td": f"<table><tr><td>{text}</td></tr></table>"}.get(kind, f"<{kind}>{rng.choice(['', '', '<b>'])}{text}{rng.choice(['', '', '<br>'])}</{kind}>"))
        if rng.random() < unwanted:
            parts.append(aside())
        return "".join(parts)

    before = "".join(aside() for _ in range(rng.randint(0, 4)))
    tag = rng.choice(ARTICLE_TAGS + ["article"] * 4 + [f'{rng.choice(["div", "section", "td"])} {rng.choice(["class", "id"])}="{unknown()}"' for _ in range(8)])
    inner = rng.choice(["", "", "", f'div class="{unknown()}"', "div"])
    middle = f"<{tag}>{inner and f'<{inner}>'}{article()}{inner and '</div>'}</{tag.split()[0]}>"
    after = "".join(aside() for _ in range(rng.randint(0, 4)))
    return f"<html><body>{rng.choice(['', '<div>', '<div class=page>'])}{before}{middle}{after}", labels


@lru_cache(maxsize=1)
def trained_labeller(pages: int = 3000, rounds: int = 5, seed: int = 11) -> BlockLabeller:
    """The network after Adam steps on ``pages`` drawn layouts, the same in every process."""
    rng = random.Random(seed)
    drawn = sorted(((page_blocks(page), labels) for page, labels in (layout_page(rng) for _ in range(pages))), key=lambda x: len(x[0]))
    model = BlockLabeller()
    batches = [drawn[i : i + 50] for i in range(0, len(drawn), 50)]
    ready = [(model.inputs([b for b, _ in batch]), np.array([y for _, labels in batch for y in labels], float)) for batch in batches]
    mean, square, step = {k: 0.0 for k in model.p}, {k: 0.0 for k in model.p}, 0
    for epoch in range(rounds):
        rng.shuffle(ready)
        for batch, labels in ready:
            step += 1
            for k, g in model.gradients(batch, labels).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                rate = 0.02 * 0.6**epoch
                model.p[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)
    return model


def main_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """``pages`` with ``text``: the article blocks in page order, one per line.

    Character references are decoded and white space inside a block becomes one space. A
    null or empty page gives an empty text. An existing column ``text`` is replaced.
    """
    model = pages.sparkSession.sparkContext.broadcast(trained_labeller())

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = []
            for start in range(0, len(batch), 256):
                blocks = [page_blocks(page or "") for page in batch.iloc[start : start + 256]]
                texts += ["\n".join(b[0] for b, yes in zip(page, keep) if yes) for page, keep in zip(blocks, model.value.is_article(blocks))]
            yield pd.Series(texts, dtype=object)

    return pages.withColumn("text", extracted(F.col(column)))
