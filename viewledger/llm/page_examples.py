"""Weakly supervised training data for the block labeller, which needs no manual labels.

Pages with semantic article markup are labelled from that markup. Their text is also rendered into
synthetic layouts with descriptive, random, misleading or no class names, so that the labeller sees
comments, sidebars and plain ``div`` pages even if the crawl is homogeneous. Each example is an
``(html, main_text)`` pair.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from html import escape
from string import ascii_lowercase

from viewledger.llm.html_blocks import Block, extract_blocks

# A selector is either a tag name or, with a leading dot, a token in a class, id or role attribute.
ARTICLE_SELECTORS = "article main .article .content .entry .main .post .story".split()
BOILERPLATE_SELECTORS = {
    "menu": "nav .breadcrumb .breadcrumbs .menu .nav .navbar .navigation .pagination".split(),
    "header": "header .banner .header .masthead .topbar".split(),
    "sidebar": "aside .aside .complementary .recommended .related .side .sidebar .widget".split(),
    "notice": "dialog .alert .consent .cookie .cookies .dialog .modal .notice .popup".split(),
    "advert": """.ad .ads .adsense .adslot .adunit .advert .advertisement .advertising .promo .share
        .social .sponsor .sponsored""".split(),
    "form": "form .login .newsletter .search .signup .subscribe".split(),
    "comments": """.comment .commentlist .comments .discussion .feedback .replies .reply .respond
        .responses .thread""".split(),
    "footer": "footer .contentinfo .copyright .foot .footer .legal".split(),
}
# Generic selectors that carry no signal about an element's content.
NEUTRAL_SELECTORS = (
    "div section .body .box .col .container .inner .page .row .text .wrapper".split()
)

# Typical phrases for each kind of boilerplate.
_BOILERPLATE_PHRASES = {
    "menu": ("Home", "About", "Contact", "News", "Next", "Skip to content"),
    "header": ("Sign in", "Welcome to"),
    "sidebar": ("Related articles", "Most read", "Read more"),
    "notice": ("We use cookies to improve this site.", "Accept all"),
    "advert": ("Advertisement", "Sponsored", "Share this"),
    "form": ("Subscribe to our newsletter", "Your email", "Search"),
    "comments": ("Comments", "Reply", "wrote:"),
    "footer": ("© All rights reserved.", "Privacy policy", "Terms of use"),
}
_BODY_SELECTORS = [".article", ".content", ".entry", ".post"]
_INLINE_BOILERPLATE_KINDS = ["advert", "sidebar", "form", "notice", "menu"]
_ALL_BOILERPLATE_SELECTORS = tuple(
    sel for group in BOILERPLATE_SELECTORS.values() for sel in group
)


def self_labelled(html: str) -> tuple[str, str] | None:
    """Return ``(html, main_text)``, or None if no ``article`` element has non-boilerplate text."""
    main_texts = [
        block.text for block in extract_blocks(html) if _is_main_content(block)
    ]
    return (html, "\n".join(main_texts)) if main_texts else None


def _is_main_content(block: Block) -> bool:
    """Return whether the block is inside an ``article`` element and outside any boilerplate.

    Elements that contain both an article and its title do not count as boilerplate, and neither
    does the header around that title.
    """
    ancestors = (
        e for e in block.element.outwards() if not (e.holds_article and e.holds_title)
    )
    boilerplate = {name for e in ancestors for name in e.names}.intersection(
        _ALL_BOILERPLATE_SELECTORS
    )
    allowed = {"header", ".header"} if "h1" in block.path else set()
    return "article" in block.path and boilerplate <= allowed


class SyntheticPageGenerator:
    """Generates labelled pages by rendering paragraphs into random HTML layouts."""

    def __init__(self, paragraphs: Sequence[str], seed: int):
        self._paragraphs = paragraphs
        self._random = random.Random(seed)
        self._named, self._obscure = True, False

    def example(self) -> tuple[str, str]:
        rng = self._random
        self._named, self._obscure = rng.random() < 0.85, False
        if rng.random() < 0.07:
            return self._fragment()
        article, main_texts = self._article() if rng.random() < 0.95 else ("", [])
        if rng.random() < 0.05:
            return self._wrapped(article), "\n".join(main_texts)
        # An article element identifies the main content, so boilerplate may use unknown class names.
        self._obscure = article.startswith("<article")
        before = self._some(
            ["header", "menu", "notice", "advert", "form", "sidebar"], 0.45
        )
        after = self._some(["comments", "sidebar", "advert", "form", "menu"], 0.4)
        if "<h1>" in article and rng.random() < 0.15:
            article = self._element("div", article, misleading=True)
        body = self._wrapped(article) + after
        if rng.random() < 0.3:
            body = self._element(
                rng.choice(["main", ".main", ".content", ".page"]), body
            )
        if "<h1>" in article and rng.random() < 0.2:
            body = self._element("div", body, misleading=True)
        page = before + body + self._some(["footer"], 0.8) + self._some(["notice"], 0.2)
        if rng.random() < 0.15:
            page = self._element(rng.choice(["form", "div"]), page, misleading=True)
        return self._wrapped(page), "\n".join(main_texts)

    def _fragment(self) -> tuple[str, str]:
        """Generate an example with a single boilerplate section or a single article paragraph."""
        if self._random.random() < 0.5:
            return (
                self._furniture(self._random.choice(["menu", *BOILERPLATE_SELECTORS])),
                "",
            )
        text = self._text(60)
        return (
            self._wrapped(self._element("article", self._element("p", escape(text)))),
            text,
        )

    def _article(self) -> tuple[str, list[str]]:
        rng, parts, main_texts = self._random, [], []
        is_semantic = self._named and rng.random() < 0.8

        def make_block(tag: str, max_words: int) -> str:
            main_texts.append(self._text(max_words))
            inner = escape(main_texts[-1])
            first, _, rest = inner.partition(" ")
            plain = [inner] * 8 + [
                f"<b>{inner}</b>",
                f"<em>{inner}</em>",
                f"<span>{inner}</span>",
            ]
            linked = [f"<a>{first}</a> {rest}"] * 2 + [f"<a>{inner}</a>"] * is_semantic
            inner = rng.choice(plain + linked)
            return f"<h1>{inner}</h1>" if tag == "h1" else self._element(tag, inner)

        title = make_block("h1", 12) if rng.random() < 0.85 else ""
        if title and is_semantic and rng.random() < 0.2:
            title = self._element(rng.choice(["header", ".header"]), title)
        for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 14])):
            if self._named:
                parts.append(self._some(["advert", *_INLINE_BOILERPLATE_KINDS], 0.04))
            kind = rng.choices(
                ["p", "short", "heading", "list", "other"], [10, 3, 2, 2, 2]
            )[0]
            if kind == "list":
                list_tag, item_tag = rng.choice(
                    [("ul", "li"), ("ol", "li"), ("dl", "dd"), ("tr", "td")]
                )
                items = [
                    make_block(item_tag, rng.choice([2, 20]))
                    for _ in range(rng.randint(1, 4))
                ]
                list_html = self._element(list_tag, "".join(items))
                parts.append(
                    self._element("table", list_html) if list_tag == "tr" else list_html
                )
            elif kind == "heading":
                parts.append(make_block(rng.choice(["h2", "h3", "h4"]), 8))
            elif kind == "other":
                parts.append(
                    self._wrapped(
                        make_block(rng.choice(["blockquote", "div", "pre"]), 80)
                    )
                )
            else:
                parts.append(make_block("p", 300 if kind == "p" else 5))
        if title and is_semantic and rng.random() < 0.25:
            parts = [self._element(rng.choice(_BODY_SELECTORS), "".join(parts))]
        if self._named:
            parts += [
                self._some(_INLINE_BOILERPLATE_KINDS, 0.04),
                self._some(["footer", "comments"], 0.15),
            ]
        inner = self._wrapped("".join([title, *parts]))
        selector = (
            rng.choice(["article"] * 5 + ARTICLE_SELECTORS) if is_semantic else "div"
        )
        misleading = bool(title) and is_semantic and rng.random() < 0.25
        return self._element(selector, inner, misleading), main_texts

    def _some(self, kinds: list[str], probability: float) -> str:
        chosen = [kind for kind in kinds if self._random.random() < probability]
        return "".join(map(self._furniture, self._random.sample(chosen, len(chosen))))

    def _furniture(self, kind: str) -> str:
        rng = self._random

        def make_text(max_words: int) -> str:
            # Without descriptive selectors, only links and stock phrases identify boilerplate.
            use_phrase = not self._named or rng.random() < 0.25
            phrase = rng.choice(_BOILERPLATE_PHRASES[kind]) if use_phrase else ""
            return escape(f"{phrase} {self._text(max_words if self._named else 4)}")

        link_texts = [self._text(rng.choice([1, 6])) for _ in range(rng.randint(2, 5))]
        anchors = [f"<a>{escape(link_text)}</a>" for link_text in link_texts]
        link_list = self._element(
            "ul", "".join(f"<li>{anchor}</li>" for anchor in anchors)
        )
        links = rng.choice([link_list, link_list, f"<div>{' | '.join(anchors)}</div>"])
        heading_tag = "h1" if kind == "header" else rng.choice(["h2", "h3", "h4"])
        heading = self._element(heading_tag, make_text(4))
        paragraphs = [
            self._element(rng.choice(["p", "p", "div", "li"]), make_text(100))
            for _ in range(3)
        ]
        if kind == "menu":
            inner = links if rng.random() < 0.9 else make_text(8)
        elif kind == "form":
            inner = f"{paragraphs[0]}<label>{make_text(3)}</label><input><button>{make_text(2)}</button>"
        elif kind == "comments":
            container = (
                rng.choice(["div", "article", ".content"]) if self._named else "div"
            )
            comments = paragraphs[: rng.randint(1, 3)]
            if rng.random() < 0.7:
                comments = [self._element(container, comment) for comment in comments]
            inner = rng.choice([heading, ""]) + "".join(comments)
        elif kind == "sidebar" and self._named and rng.random() < 0.3:
            teasers = (heading + summary for summary in paragraphs[: rng.randint(1, 3)])
            inner = "".join(self._element("article", teaser) for teaser in teasers)
        else:
            choices = [make_text(40), heading, links, *paragraphs[:2]]
            inner = "".join(rng.sample(choices, rng.randint(1, 3)))
        selector = rng.choice(
            BOILERPLATE_SELECTORS[kind][:1] * 2 + BOILERPLATE_SELECTORS[kind]
        )
        if selector.startswith(".") and rng.random() < 0.15:
            selector = f"{rng.choice(_BODY_SELECTORS)}-{selector[1:]}"
        if self._obscure and rng.random() < 0.3:
            selector = rng.choice([self._unknown_mark(), self._unknown_mark(), "div"])
        if self._named and selector.startswith(".") and rng.random() < 0.35:
            # A small boilerplate section may be a single paragraph or list.
            tag = rng.choice(["div", "div", "p", "ul", "ol"])
            inner = (
                f"<li>{make_text(40)}<li>{make_text(40)}"
                if tag in ("ul", "ol")
                else make_text(30)
            )
            return f'<{tag} class="{selector[1:]}">{inner}</{tag}>'
        return self._element(selector if self._named else "div", self._wrapped(inner))

    def _text(self, max_words: int) -> str:
        words = self._random.choice(self._paragraphs).split()
        start = self._random.randint(0, max(len(words) - max_words, 0))
        return " ".join(words[start : start + self._random.randint(1, max_words)])

    def _wrapped(self, inner: str) -> str:
        while self._random.random() < 0.3:
            selectors = [self._random.choice(NEUTRAL_SELECTORS), self._unknown_mark()]
            inner = self._element(self._random.choice(selectors), inner)
        return inner

    def _unknown_mark(self) -> str:
        return "." + "".join(self._random.choices(ascii_lowercase, k=6))

    def _element(self, selector: str, inner: str, misleading: bool = False) -> str:
        """Wrap ``inner`` in an element matching ``selector``, sometimes adding random classes.

        If ``misleading`` is set, boilerplate class names may be added as well.
        """
        rng, selectors = self._random, [selector]
        while rng.random() < (0.2 if len(selectors) == 1 else 0.5):
            selectors.append(self._unknown_mark())
        if misleading:
            selectors += rng.sample(_ALL_BOILERPLATE_SELECTORS, rng.randint(1, 3))
        tag = (
            rng.choice(["div", "div", "section"])
            if selector.startswith(".")
            else selector
        )
        classes = " ".join(sel[1:] for sel in selectors if sel.startswith("."))
        return (
            f'<{tag} class="{classes}">{inner}</{tag}>'
            if classes
            else f"<{tag}>{inner}</{tag}>"
        )
