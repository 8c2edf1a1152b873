"""Generated web pages whose article parts are marked, to learn page layouts from.

The words are random letters: only the structure, attribute names and amounts of
text carry information, and they vary as they do between sites.
"""

import random

#: Attribute that says whether an element's text belongs to the article ("1") or not ("0").
MARK = "data-part"


class _Writer:
    def __init__(self, seed: int):
        self.rng = random.Random(seed)

    def pick(self, *options):
        return self.rng.choice(options)

    def maybe(self, chance: float, part: str) -> str:
        return part if self.rng.random() < chance else ""

    def words(self, least: int, most: int) -> str:
        n = int(least * (most / least) ** self.rng.random())
        out = ["".join(self.rng.choices("etaoinshrdlu", k=self.rng.randint(1, 11))) for _ in range(n)]
        marks = self.pick(("", ",", "."), ("", "", ".", "###", "!!"), ("", "", "", ""))
        text = " ".join(w + (self.pick(*marks) if self.rng.random() < 0.2 else "") for w in out)
        return text.capitalize() + self.pick(".", ".", "", "!")

    def links(self, n: int) -> str:
        return "".join(f'<li><a href="/{k}">{self.words(1, 4)}</a></li>' for k in range(n))

    def named(self, tag: str, *names: str) -> str:
        name = self.pick(*names)
        return f'{tag} {self.pick("class", "class", "id")}="{name}"'

    def box(self, head: str, inner: str, mark: str = "0") -> str:
        return f'<{head} {MARK}="{mark}">{inner}</{head.split()[0]}>'

    def navigation(self) -> str:
        head = self.pick("nav", "nav", self.named("div", "nav", "menu", "navigation", "breadcrumbs"))
        return self.box(head, f"<ul>{self.links(self.rng.randint(2, 12))}</ul>")

    def header(self) -> str:
        head = self.pick("header", self.named("div", "header", "masthead", "top", "site-header"))
        inner = self.pick(f"<h1>{self.words(1, 5)}</h1>", f"<div>{self.words(1, 8)}</div>", f"<p>{self.words(2, 9)}</p>")
        return self.box(head, inner + self.maybe(0.5, self.navigation()))

    def advert(self) -> str:
        head = self.named("div", "ad", "ads", "advert", "sponsored", "promo", "ad-banner")
        return self.box(head, self.pick(self.words(3, 30), f"<p>{self.words(3, 30)}</p>", f'<a href="/x">{self.words(2, 15)}</a>'))

    def notice(self) -> str:
        head = self.named(self.pick("div", "section", "p"), "cookie-notice", "notice", "consent", "alert", "newsletter", "popup")
        return self.box(head, self.words(5, 40) + self.maybe(0.5, f"<button>{self.words(1, 2)}</button>"))

    def sidebar(self) -> str:
        head = self.pick("aside", self.named("div", "sidebar", "widget", "related", "aside"))
        inner = self.pick(f"<h3>{self.words(1, 4)}</h3><ul>{self.links(self.rng.randint(2, 9))}</ul>",
                          f"<h2>{self.words(1, 4)}</h2><p>{self.words(5, 60)}</p>", f"<p>{self.words(5, 60)}</p>")
        return self.box(head, inner)

    def comments(self) -> str:
        head = self.pick(self.named("section", "comments", "discussion"), self.named("div", "comments", "comment-list", "replies"))
        tag = self.pick("div", "li", "article")
        each = "".join(f'<{tag} class="comment"><p>{self.words(3, 80)}</p></{tag}>' for _ in range(self.rng.randint(1, 6)))
        return self.box(head, f"<h3>{self.words(1, 3)}</h3>{each}")

    def form(self) -> str:
        head = self.pick("form", self.named("form", "search", "login", "contact", "subscribe"))
        return self.box(head, f'<label>{self.words(1, 6)}</label><input name="q"><p>{self.words(2, 20)}</p><button>{self.words(1, 2)}</button>')

    def sharing(self) -> str:
        head = self.named(self.pick("div", "div", "ul", "p"), "share", "social", "share-buttons", "follow-us")
        link = "li" if head.startswith("ul") else "span"
        return self.box(head, "".join(f'<{link}><a href="/s">{self.words(1, 4)}</a></{link}>' for _ in range(self.rng.randint(1, 5))))

    def footer(self) -> str:
        head = self.pick("footer", "footer", self.named("div", "footer", "site-footer", "copyright", "legal"))
        return self.box(head, self.pick(f"&copy; {self.words(2, 30)}", f"<p>{self.words(3, 40)}</p>",
                                        f"<ul>{self.links(4)}</ul><p>{self.words(3, 20)}</p>"))

    def paragraph(self) -> str:
        text = self.words(1, 220)
        return self.pick(f"<p>{text}</p>", f"<p>{text}</p>", f"<p>{text}</p>", f"<p>{text}", f"<p><b>{text}<br>",
                         f'<p>{text} <a href="/y">{self.words(1, 5)}</a> {self.words(1, 20)}</p>', f"<div>{text}</div>",
                         f"<h2>{self.words(1, 8)}</h2><p>{text}</p>", f"<blockquote>{text}</blockquote>",
                         f"<ul><li>{self.words(1, 15)}</li><li>{self.words(1, 15)}</li><li>{self.words(1, 15)}</li></ul>",
                         f"<table><tr><td>{self.words(1, 5)}</td><td>{self.words(1, 5)}</td></tr></table>",
                         f"<figure><figcaption>{self.words(2, 15)}</figcaption></figure>", f"<pre>{text}</pre>")

    def chapter(self, parts: list[str]) -> str:
        """Some parts of an article in a section, which may be named like another part of a page."""
        name = self.pick("discussion", "comment", "related", "notice", "legal", "social", "main", "content")
        more = self.pick("-of-results", "-on-methods", "-work", "-and-outlook", "-by-region")
        head = self.pick("section", f'section class="{name}{more}"', f'section id="{name}{more}"', f'div class="{name}{more}"')
        return f"<{head}><h2>{self.words(1, 8)}</h2>{''.join(parts)}</{head.split()[0]}>"

    def article(self) -> str:
        head = self.pick("article", "article", "main", "div", self.named("div", "content", "article", "post", "entry-content",
                                                                  "story", "article-body", "main", "post-content"),
                         self.named("section", "content", "article", "post", "story"))
        parts = [self.paragraph() for _ in range(self.pick(0, 1, 2, 4, 8, 16))]
        if len(parts) > 1 and self.rng.random() < 0.3:
            start = self.rng.randrange(len(parts) - 1)
            end = self.rng.randint(start + 1, len(parts))
            parts[start:end] = [self.chapter(parts[start:end])]
        for inset in (self.advert, self.notice, self.sidebar, self.form, self.sharing):
            if parts and self.rng.random() < 0.07:
                parts.insert(self.rng.randint(0, len(parts)), inset())
        title = self.pick("h1", "h1", "h2")
        inner = f"<{title}>{self.words(1, 20)}</{title}>" + "".join(parts) + self.maybe(0.1, self.comments())
        return self.box(head, inner, "1")

    def table(self, parts: list[str]) -> str:
        """The parts of a page laid out in the cells of a table."""
        cells = [f"<td>{part}</td>" + self.maybe(0.4, "</tr><tr>") for part in parts if part]
        return f"<table><tr>{''.join(cells)}</tr></table>"

    def page(self) -> str:
        order = [self.maybe(0.5, self.header()), self.maybe(0.7, self.navigation()), self.maybe(0.2, self.notice()),
                 self.maybe(0.5, self.advert()), self.maybe(0.15, self.sidebar()), self.article(),
                 self.maybe(0.2, self.advert()), self.maybe(0.3, self.comments()), self.maybe(0.3, self.sidebar()),
                 self.maybe(0.2, self.form()), self.maybe(0.1, self.notice()), self.maybe(0.8, self.footer())]
        body = "".join(order) if self.rng.random() < 0.9 else self.table(order)
        for _ in range(self.pick(0, 0, 1, 2)):
            body = f'<{self.named("div", "page", "wrapper", "container", "site", "row")}>{body}</div>'
        return f"<html><head><title>{self.words(1, 9)}</title></head><body {MARK}=\"0\">{body}</body></html>"


def labelled_pages(n: int, seed: int) -> list[str]:
    """HTML of ``n`` pages; the same seed gives the same pages."""
    return [_Writer(seed * 1_000_003 + k).page() for k in range(n)]
