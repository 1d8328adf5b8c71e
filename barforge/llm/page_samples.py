"""Labelled pages to learn page layouts from.

A small grammar writes pages as sites build them: the article under varying
elements and class names, and around and inside it menus, headers, sidebars,
notices, adverts, forms and comments. The words are made up; only the layout
carries meaning. The element that holds the article is marked ``data-main``, and
blocks inside it that don't belong to it ``data-other``.
"""

from __future__ import annotations

import random

#: Class names that sites give to the parts of a page.
ARTICLE = ["article", "post", "entry content", "story", "post body", "article body", "main content", "text", "content", "page content", "markdown body", "prose"]
OTHER = {
    "menu": ["nav", "menu", "navbar", "main menu", "topnav", "breadcrumb", "navigation", "tabs", "toc", "pagination", "pager"],
    "header": ["header", "masthead", "site header", "top bar", "branding", "banner", "logo"],
    "footer": ["footer", "site footer", "copyright", "colophon", "bottom", "legal", "imprint"],
    "sidebar": ["sidebar", "aside", "widget", "widget area", "rail", "secondary", "related", "recommended", "popular posts", "tags", "author bio"],
    "notice": ["cookie notice", "cookie banner", "consent", "gdpr", "alert", "notice", "modal", "popup", "overlay", "paywall", "subscribe"],
    "advert": ["ad", "ads", "advert", "advertisement", "sponsored", "promo", "banner ad", "adsbygoogle", "sponsor", "promotion"],
    "form": ["form", "search", "newsletter", "login", "signup", "contact form", "feedback"],
    "comments": ["comments", "comment list", "comment", "replies", "discussion", "disqus thread", "responses", "reviews"],
    "share": ["share", "social", "share buttons", "sharing", "follow"],
}
TAGS = {"menu": ["nav", "div", "ul"], "header": ["header", "div"], "footer": ["footer", "div"], "sidebar": ["aside", "div", "section"], "notice": ["div", "section", "dialog"], "advert": ["div", "aside", "p"], "form": ["form", "div"], "comments": ["section", "div", "ol"], "share": ["div", "ul"]}


class PageWriter:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        r = self.random
        made = ["".join(r.choice("aeioubcdfglmnprst") for _ in range(r.randint(2, 10))) for _ in range(r.randint(low, high))]
        made = [w + r.choice([",", "."]) if r.random() < 0.12 else w for w in made]
        return " ".join(made).capitalize()

    def prose(self) -> str:
        r = self.random
        text = self.words(*r.choice([(1, 4), (5, 30), (20, 120)])) + "."
        if r.random() < 0.2:
            text += f' <a href="#">{self.words(1, 3)}</a> {self.words(3, 20)}.'
        return f"<b>{text}</b>" if r.random() < 0.1 else text

    def attributes(self, names: list[str], bare: float) -> str:
        r = self.random
        if r.random() < bare:
            return ""
        name = r.choice(names)
        return f' {r.choice(["class", "class", "id"])}="{name.replace(" ", r.choice(["-", " ", "_"]))}"'

    def links(self) -> str:
        items = [f'<a href="#">{self.words(1, 4)}</a>' for _ in range(self.random.randint(2, 9))]
        return "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>" if self.random.random() < 0.7 else " | ".join(items)

    def other(self, kind: str, mark: str = "") -> str:
        """A part of the page that isn't the article."""
        r = self.random
        tag = r.choice(TAGS[kind])
        # a part without a telling element needs a telling name
        attributes = self.attributes(OTHER[kind], 0.6 if tag in ("nav", "header", "footer", "aside", "form") else 0.0)
        if kind in ("menu", "share"):
            body = self.links()
        elif kind == "form":
            body = f"<label>{self.words(1, 4)}</label><input><p>{self.words(2, 12)}</p><button>{self.words(1, 2)}</button>"
        elif kind == "comments":
            body = f"<h3>{self.words(1, 3)}</h3>" + "".join(
                f"<div{self.attributes(['comment', 'reply', 'comment body'], 0.3)}><p>{self.prose()}</p></div>" for _ in range(r.randint(1, 5))
            )
        elif kind == "header":
            body = r.choice([self.links(), f"<h1>{self.words(1, 5)}</h1>", f"<p>{self.words(2, 9)}</p>" + self.other("menu")])
        elif kind == "sidebar":
            body = f"<h3>{self.words(1, 4)}</h3>" + r.choice([self.links(), f"<p>{self.prose()}</p>"])
        else:
            body = r.choice([self.words(2, 25), f"<p>{self.words(4, 40)}</p>", f"&copy; {self.words(1, 8)}", self.links()])
        if tag == "ul":
            body = f"<li>{body}</li>"
        return f"<{tag}{attributes}{mark}>{body}</{tag}>"

    def article_parts(self) -> str:
        r = self.random
        parts = [f"<h1>{self.words(2, 12)}</h1>"] if r.random() < 0.8 else []
        for _ in range(r.choice([1, 2, 4, 8, 15])):
            kind = r.random()
            if kind < 0.75:
                parts.append(f"<p>{self.prose()}</p>")
            elif kind < 0.82:
                parts.append(f"<h2>{self.words(1, 8)}</h2>")
            elif kind < 0.88:
                parts.append("<ul>" + "".join(f"<li>{self.words(2, 20)}</li>" for _ in range(r.randint(2, 6))) + "</ul>")
            elif kind < 0.91:
                parts.append(f"<blockquote><p>{self.prose()}</p></blockquote>")
            elif kind < 0.94:
                parts.append("<table>" + "".join(f"<tr><td>{self.words(1, 3)}</td><td>{self.words(1, 3)}</td></tr>" for _ in range(3)) + "</table>")
            elif kind < 0.97:
                parts.append(f"<div>{self.prose()}</div>")
            else:
                parts.append(f"<figure><figcaption>{self.words(2, 12)}</figcaption></figure>")
        for kind in ("advert", "share", "form", "sidebar", "comments", "notice"):
            if r.random() < 0.12:
                parts.insert(r.randint(1, len(parts)) if kind != "comments" else len(parts), self.other(kind, " data-other"))
        return "".join(parts)

    def article(self) -> str:
        parts = self.article_parts()
        tag = self.random.choice(["article", "main", "div", "section"])
        return f"<{tag}{self.attributes(ARTICLE, 0.7 if tag in ('article', 'main') else 0.15)} data-main>{parts}</{tag}>"

    def plain_page(self) -> str:
        """An article that stands in the body itself, alone or among other parts."""
        r = self.random
        above = [self.other(k, " data-other") for k in ("notice", "header", "menu", "advert") if r.random() < 0.3]
        below = [self.other(k, " data-other") for k in ("share", "comments", "sidebar", "form", "footer") if r.random() < 0.3]
        return f"<html><head><title>{self.words(1, 8)}</title></head><body data-main>{''.join(above)}{self.article_parts()}{''.join(below)}</body></html>"

    def page(self) -> str:
        r = self.random
        above = [self.other(k) for k in ("notice", "header", "menu", "advert", "form") if r.random() < 0.5]
        below = [self.other(k) for k in ("share", "comments", "sidebar", "advert", "form", "notice", "footer") if r.random() < 0.45]
        middle = self.article()
        if r.random() < 0.3:
            middle = self.other("sidebar") + middle
        for _ in range(r.randint(0, 2)):
            middle = f"<div{self.attributes(['container', 'wrapper', 'row', 'page', 'site', 'layout', 'col'], 0.3)}>{middle}{below.pop() if below and r.random() < 0.4 else ''}</div>"
        return f"<html><head><title>{self.words(1, 8)}</title></head><body>{''.join(above)}{middle}{''.join(below)}</body></html>"


def labelled_pages(n: int, seed: int = 7) -> list[str]:
    writer = PageWriter(seed)
    return [writer.plain_page() if i % 5 == 4 else writer.page() for i in range(n)]
