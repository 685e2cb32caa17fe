"""The main text of web pages: boosted trees over page elements, decoded along the page's tree.

Each element gets features of its subtree, its attributes, its depth and its
siblings.  The trees give the chance that it holds main text.  An element
inside a dropped one can't be kept, so the best consistent choice over the
whole page is found from the leaves up.
"""

from __future__ import annotations

import random
import re
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from loadscope.llm.boosting import Trees, fit_trees
from loadscope.llm.columns import strings

EXAMPLE_PAGES = 500

#: Comments, declarations and tags.  As in browsers, a quote opens a value only after an equals sign, a value runs to
#: the next quote of its kind, and what the page's end cuts off still counts as a tag.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)(
    (?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+))?+)*+)(?:>|\Z)""", re.S | re.X)
NAMES = re.compile(r"\b(?:class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?", re.I)
#: Elements without content, such that only their own closing tag ends, and others whose content is no text of the page.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style title noscript template iframe textarea".split())
SKIPPED = RAW | set("svg select object canvas annotation annotation-xml".split())
#: Elements that run on within a line of text.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
             "span strike strong sub sup time tt u var wbr br img "
             "math maction merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt "
             "mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split())
#: What an opening tag ends without a closing tag.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
        "th": ("td", "th"), "option": ("option",)}
#: Name parts of surrounding matter and of main text in class, id and role attributes.
AROUND = set("ad ads advert advertisement adverts alert author banner bar bio breadcrumb breadcrumbs byline comment comments "
             "consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus feedback foot footer form "
             "gdpr hidden head header legal links login masthead menu meta modal nav navbar navigation newsletter notice "
             "pager pagination popup promo promotion recommended related reply replies respond rail search share sharing "
             "sidebar signup social sponsor sponsored subscribe subscription tags teaser toolbar top widget".split())
MAIN = set("article articlebody body content entry main page post story text".split())
GROUPS = [("nav", "menu"), ("header",), ("footer",), ("aside",), ("form", "button", "fieldset", "dialog"), ("article", "main"),
          ("section",), ("div",), ("p", "blockquote", "pre"), ("h1", "h2"), ("h3", "h4", "h5", "h6"), ("ul", "ol", "dl"),
          ("li", "dt", "dd"), ("table", "tbody", "tr", "td", "th")]
GROUP = {tag: i for i, tags in enumerate(GROUPS) for tag in tags}


def end_of_skipped(name: str, html: str, start: int) -> int:
    """Where an element of SKIPPED ends whose content starts at ``start``.

    As in browsers, a block element ends an open drawing unless it stands in a
    foreignObject.  Other elements without a closing tag end there too, but raw
    text runs to the end of the page.
    """
    if name in RAW:
        end = re.compile(f"</{name}[^>]*>", re.I).search(html, start)
        return end.end() if end else len(html)
    depth, foreign, block = 1, 0, len(html)
    for m in re.compile(rf"<(/?)({name}|foreignobject|{'|'.join(GROUP)})(?=[\s/>])[^>]*>", re.I).finditer(html, start):
        tag, step = m[2].lower(), -1 if m[1] else 0 if m[0].endswith("/>") else 1
        if tag == name:
            depth += step
            if not depth:
                return m.end()
        elif tag == "foreignobject":
            foreign += step
        else:
            block = min(block, m.start())
            if name == "svg" and not foreign:
                break
    return block


class Page:
    """Elements of a page, inline ones left out, with their runs of text in page order."""

    def __init__(self, html: str):
        self.tag, self.parent, self.around, self.main = ["#page"], [0], [0], [0]
        self.blocks: list[tuple[int, str]] = []
        self.linked = [0]
        stack, text, in_link, pos = [0], [], 0, 0
        while True:
            m = TAG.search(html, pos)
            piece = html[pos:m.start() if m else len(html)]
            if piece:
                text.append(piece)
                if in_link:
                    self.linked[stack[-1]] += len(piece)
            if not m:
                break
            pos = m.end()
            name = m[2]
            if not name:
                continue
            name, closing = name.lower(), m[1]
            if name in INLINE:
                if name == "a":
                    in_link = not closing
                elif name == "br":
                    text.append(" ")
                continue
            if name.startswith("annotation"):
                # The source of a formula stands within its line.
                if not closing:
                    pos = end_of_skipped(name, html, pos)
                continue
            self.end_block(stack[-1], text)
            text = []
            if closing:
                at = next((i for i in range(len(stack) - 1, 0, -1) if self.tag[stack[i]] == name), 0)
                if at:
                    del stack[at:]
                continue
            if name in SKIPPED:
                if not m[3].endswith("/"):
                    pos = end_of_skipped(name, html, pos)
                continue
            if name in VOID:
                continue
            for ended in ENDS.get(name, ("p",)):
                # Only the innermost element of that kind ends, and none beyond a list, table or section.
                for i in range(len(stack) - 1, 0, -1):
                    if self.tag[stack[i]] == ended:
                        del stack[i:]
                        break
                    if self.tag[stack[i]] not in ("p", "li", "dt", "dd", "td", "th", "tr"):
                        break
            names = re.split(r"[^a-z]+", " ".join(x[1] or "hidden" for x in NAMES.finditer(m[3])).lower())
            self.tag.append(name)
            self.parent.append(stack[-1])
            self.around.append(sum(n in AROUND for n in names))
            self.main.append(sum(n in MAIN for n in names))
            self.linked.append(0)
            stack.append(len(self.tag) - 1)
        self.end_block(stack[-1], text)

    def end_block(self, element: int, text: list[str]) -> None:
        block = " ".join(unescape("".join(text)).split())
        if block:
            self.blocks.append((element, block))

    def features(self) -> np.ndarray:
        """One row per element."""
        n = len(self.tag)
        chars, blocks, stops, linked = np.zeros(n), np.zeros(n), np.zeros(n), np.array(self.linked, float)
        for element, text in self.blocks:
            chars[element] += len(text)
            blocks[element] += 1
            stops[element] += sum(map(text.count, ".,;!?"))
        own = chars.copy()
        depth, inside, within, place = np.zeros(n), np.zeros(n), np.zeros(n), np.zeros(n)
        elements, children = np.ones(n), np.zeros(n)
        for i in range(1, n):
            p = self.parent[i]
            depth[i] = depth[p] + 1
            inside[i] = inside[p] + (self.around[p] > 0 or GROUP.get(self.tag[p], 9) in (0, 2, 3, 4))
            within[i] = within[p] + (GROUP.get(self.tag[p]) == 5 or self.main[p] > 0)
            place[i] = children[p]
            children[p] += 1
        for i in range(n - 1, 0, -1):
            for x in (chars, blocks, stops, linked, elements):
                x[self.parent[i]] += x[i]
        parent = np.array(self.parent)
        kind = np.array([GROUP.get(t, len(GROUPS)) for t in self.tag])
        share = lambda a, b: a / np.maximum(b, 1)
        return np.column_stack([
            np.eye(len(GROUPS) + 1)[kind], np.array(self.around), np.array(self.main), inside, within, depth,
            np.log1p(chars), np.log1p(own), share(chars, elements), share(linked, chars), share(stops, chars),
            share(chars, blocks), share(chars, chars[parent]), share(chars, np.full(n, chars[0])), place,
            share(place, children[parent]), children])

    def kept(self, chance: np.ndarray) -> np.ndarray:
        """The likeliest choice of elements in which none is kept inside a dropped one."""
        odds = np.log(np.clip(chance, 1e-4, 1 - 1e-4) / np.clip(1 - chance, 1e-4, 1 - 1e-4))
        keep, drop = odds.copy(), -odds
        for i in range(len(odds) - 1, 0, -1):
            keep[self.parent[i]] += max(keep[i], drop[i])
            drop[self.parent[i]] += drop[i]
        chosen = keep > drop
        for i in range(1, len(odds)):
            chosen[i] &= chosen[self.parent[i]]
        return chosen


#: Marks main text in made-up pages.
MARK = "\x01"


def example_page(r: random.Random) -> str:
    """A made-up page with usual surroundings, in named or in plain elements."""
    word = lambda: "".join(r.choice("aeiounrtslmdkpbgv") for _ in range(r.randint(1, 9)))
    words = lambda a, b: " ".join(word() for _ in range(r.randint(a, b)))
    prose = lambda: " ".join(words(1, 14).capitalize() + "." for _ in range(r.choice([1, 1, 2, 4, 9])))
    links = lambda: "<ul>" + "".join(f"<li><a href='/x'>{words(1, 3)}</a></li>" for _ in range(r.randint(2, 9))) + "</ul>"
    notes = lambda: r.choice([prose(), f"<p>{prose()}</p>", links(), f"<h3>{words(1, 3)}</h3><p>{prose()}</p>"])
    around = {
        "nav": (["nav", "menu", "navigation", "top-menu", "breadcrumbs"], links),
        "header": (["header", "masthead", "site-header"], lambda: r.choice([words(1, 4), f"<h1>{words(1, 3)}</h1>" + links()])),
        "footer": (["footer", "site-footer", "copyright", "legal"], lambda: "&copy; " + r.choice([words(1, 9), prose(), links()])),
        "aside": (["sidebar", "related", "widget", "promo", "right-rail"], notes),
        "form": (["newsletter", "search-form", "login", "subscribe"], lambda: f"<label>{words(1, 4)}</label><p>{prose()}</p>"),
        "": (["ad", "ads", "advert", "banner", "cookie-notice", "consent", "share", "social", "sponsored", "notice"], notes),
    }

    def extra(kinds: list[str]) -> str:
        tag = r.choice(kinds)
        names, inner = around[tag]
        if tag and r.random() < 0.6:
            return f"<{tag}>{inner()}</{tag}>"
        holder = r.choice(["div", "section", "aside"])
        return f"<{holder} {r.choice(['class', 'id'])}=\"{r.choice(names)}\">{inner()}</{holder}>"

    part = lambda: r.choice([f"<p>{MARK}{prose()}</p>"] * 6 + [
        f"<p><b>{MARK}{prose()}<br>", f"<h2>{MARK}{words(1, 6)}</h2>", f"<blockquote><p>{MARK}{prose()}</p></blockquote>",
        "<ul>" + "".join(f"<li>{MARK}{words(2, 9)}</li>" for _ in range(3)) + "</ul>",
        f"<table><tr><td>{MARK}{words(1, 4)}</td><td>{MARK}{words(1, 4)}</td></tr></table>", f"<div>{MARK}{prose()}</div>"])
    title = f"<h1>{MARK}{words(1, 9)}</h1>"
    body = r.choice([title, f"<header>{title}</header>", ""]) + "".join(part() for _ in range(r.choice([1, 2, 5, 12])))
    if r.random() < 0.3:
        body += extra(["", "aside", "form"]) + part()
    talk = "".join(f"<{t}>{prose()}</{t}>" for t in [r.choice(["p", "li", "div"])] * r.randint(1, 6))
    talk = f"<{r.choice(['div', 'section'])} {r.choice(['class', 'id'])}=\"{r.choice(['comments', 'comment-list', 'replies', 'discussion'])}\">" + talk
    talk += "</div>" if talk.startswith("<div") else "</section>"
    talk = talk if r.random() < 0.35 else ""
    if r.random() < 0.5:
        body += talk
        talk = ""
    holder = r.choice(["article", "article", "main", "div class=\"content\"", "div id=\"main-content\"", "div class=\"post-body\"", "div"])
    body = f"<{holder}>{body}</{holder.split()[0]}>"
    if r.random() < 0.3:
        body = f"<div class=\"{r.choice(['wrapper', 'container', 'page', 'row'])}\">{body}{extra(['aside'])}</div>"
    before = "".join(extra(["nav", "header", "", "nav"]) for _ in range(r.randint(0, 3)))
    after = "".join(extra(["footer", "aside", "", "form"]) for _ in range(r.randint(0, 3)))
    return f"<html><head><title>{words(1, 5)}</title></head><body>{before}{body}{talk}{after}</body></html>"


def train(spark: SparkSession, pages: int = EXAMPLE_PAGES) -> Trees:
    """Trees fitted to the elements of ``pages`` made-up pages, the same ones each time."""
    r = random.Random(5)
    rows, labels = [], []
    for _ in range(pages):
        page = Page(example_page(r))
        main = np.zeros(len(page.tag), bool)
        for element, text in page.blocks:
            main[element] |= MARK in text
        for i in range(len(main) - 1, 0, -1):
            main[page.parent[i]] |= main[i]
        page.blocks = [(e, t.replace(MARK, "")) for e, t in page.blocks]
        rows.append(page.features())
        labels.append(main)
    return fit_trees(spark, np.concatenate(rows), np.concatenate(labels), trees=15, depth=5)


def main_texts(pages: list[str], trees: Trees) -> list[str]:
    """Main text of each page: its kept blocks in page order with an empty line between them."""
    out = []
    for start in range(0, len(pages), 200):
        parsed = [Page(html) for html in pages[start:start + 200]]
        rows = [p.features() for p in parsed]
        chance = np.split(trees.probability(np.concatenate(rows)), np.cumsum([len(x) for x in rows])[:-1])
        for page, p in zip(parsed, chance):
            keep = page.kept(p)
            out.append("\n\n".join(text for element, text in page.blocks if keep[element]))
    return out


def main_text(spark: SparkSession, html: Column) -> Column:
    """Main text of each page; a null or empty page, or one without main text, gives an empty text."""
    trees = train(spark)

    @F.arrow_udf("string")
    def of(pages: pa.Array) -> pa.Array:
        return pa.array(main_texts(list(strings(pages)), trees), pa.string())
    return of(html)
