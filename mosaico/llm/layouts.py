"""Made-up pages whose main text is known, to train the extractor on.

Each page draws its own layout: which parts it has, which elements and class
names they use, how long their texts are. Elements of the main text carry the
attribute ``data-main``, which the extractor's features never look at.
"""

from __future__ import annotations

import random

CONTENT = ["content", "article-body", "post", "entry-content", "story", "main-text", "text", "page"]
PARTS = {  # kind of part: elements and class names it appears under
    "menu": (["nav", "div", "ul"], ["menu", "navbar", "main-nav", "breadcrumbs", "tabs", ""]),
    "head": (["header", "div"], ["header", "masthead", "site-title", "top", ""]),
    "foot": (["footer", "div"], ["footer", "copyright", "legal", "site-info", ""]),
    "side": (["aside", "div", "section"], ["sidebar", "related", "widget", "recommended", "more-stories"]),
    "notice": (["div", "section", "p"], ["cookie-notice", "consent", "banner", "alert", "newsletter", "popup"]),
    "advert": (["div", "aside", "p"], ["ad", "ads", "advert", "sponsored", "promo", "ad-slot"]),
    "form": (["form"], ["search", "login", "subscribe", "contact", ""]),
    "comments": (["section", "div", "ol"], ["comments", "comment-list", "replies", "discussion", "responses"]),
}


class Page:
    def __init__(self, seed: int):
        self.r = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        r = self.r
        made = ["".join(r.choices("aeiourstnlmdc", k=r.randint(2, 9))) for _ in range(r.randint(low, high))]
        return " ".join(made).capitalize() + r.choice([".", ".", "", "!"])

    def element(self, tag: str, inside: str, name: str = "", main: bool = False) -> str:
        named = f' {self.r.choice(["class", "id"])}="{name}"' if name else ""
        return f"<{tag}{named}{' data-main' if main else ''}>{inside}</{tag}>"

    def links(self) -> str:
        items = [f'<a href="/{i}">{self.words(1, 4)}</a>' for i in range(self.r.randint(2, 9))]
        if self.r.random() < 0.7:
            return "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>"
        return " | ".join(items)

    def part(self, kind: str) -> str:
        r = self.r
        tags, names = PARTS[kind]
        if kind == "menu":
            inside = self.links()
        elif kind == "head":
            inside = r.choice([self.words(1, 6), f"<a href='/'>{self.words(1, 3)}</a><p>{self.words(2, 9)}</p>"])
        elif kind == "foot":
            inside = "&copy; " + self.words(2, 25) + r.choice(["", self.links()])
        elif kind == "side":
            inside = f"<h3>{self.words(1, 4)}</h3>" + r.choice([self.links(), f"<p>{self.words(5, 40)}</p>"])
        elif kind == "form":
            inside = f"<label>{self.words(1, 5)}</label><input><button>{self.words(1, 2)}</button>"
        elif kind == "comments":
            one = lambda: f"<div class='{r.choice(['comment', 'reply', 'user'])}'><b>{self.words(1, 2)}</b>" \
                          f"<p>{self.words(3, 60)}</p></div>"
            inside = f"<h3>{self.words(1, 3)}</h3>" + "".join(one() for _ in range(r.randint(1, 6)))
        else:
            inside = r.choice([self.words(2, 40), f"<p>{self.words(3, 40)}</p><a href='#'>{self.words(1, 3)}</a>"])
        return self.element(r.choice(tags), inside, r.choice(names))

    def article(self) -> str:
        r, blocks = self.r, []
        if r.random() < 0.8:
            blocks.append(self.element(r.choice(["h1", "h2"]), self.words(1, 12), main=True))
        for _ in range(r.choice([1, 2, 3, 5, 8, 14])):
            text = self.words(*r.choice([(1, 5), (5, 40), (20, 120), (60, 200)]))
            if r.random() < 0.3:
                text = f"<b>{text}</b>" if r.random() < 0.5 else text + f" <a href='/x'>{self.words(1, 4)}</a>"
            tag = r.choices(["p", "li", "blockquote", "h3", "pre", "div"], [20, 1, 1, 2, 1, 2])[0]
            made = self.element(tag, text, main=True)
            blocks.append(f"<ul data-main>{made}</ul>" if tag == "li" else made)
            if r.random() < 0.05:
                blocks.append(self.part(r.choice(["advert", "notice", "side"])))
        tag, name = r.choice([("article", ""), ("main", ""), ("article", "post"), ("div", r.choice(CONTENT)),
                              ("section", r.choice(CONTENT)), ("div", r.choice(CONTENT))])
        return self.element(tag, "".join(blocks), name)

    def html(self) -> str:
        r = self.r
        some = lambda kinds: "".join(self.part(k) for k in kinds if r.random() < 0.5)
        middle = some(["side"]) + self.article() + some(["comments", "side", "advert"])
        if r.random() < 0.4:
            middle = self.element("div", middle, r.choice(["wrapper", "container", "row", "layout"]))
        return (f"<html><head><title>{self.words(2, 8)}</title></head><body>"
                + some(["notice", "head", "menu", "form", "advert"]) + middle
                + some(["form", "notice", "menu", "foot"]) + "</body></html>")
