"""Synthetic pages with known main text, used to train the default block classifier.

Pages are generated from common layouts with placeholder words, since only word counts, links and
nesting matter. Sections are marked with semantic HTML elements, marked with CSS classes or left
unlabelled. Flat pages are a single sequence of blocks, as in hand-written HTML.
"""

from __future__ import annotations

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Maps each page section to its semantic HTML element and a typical CSS class.
_PAGE_SECTIONS = {
    "menu": ("nav", "menu"),
    "header": ("header", "site-header"),
    "footer": ("footer", "footer"),
    "sidebar": ("aside", "sidebar"),
    "notice": ("dialog", "cookie-notice"),
    "advert": ("aside", "ad"),
    "form": ("form", "newsletter"),
    "comments": ("aside", "comments"),
    "article": ("article", "story"),
    "heading": ("header", "story-top"),
}
_STYLES = ("elements", "classes", "bare", "flat")
_PARAGRAPH_TEMPLATES = ("<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "{}<br>")


def generate_labelled_pages(
    spark: SparkSession, count: int = 240, seed: int = 0
) -> DataFrame:
    """Generate ``count`` pages with the columns ``html`` and ``main_text``."""
    html, main_text = zip(*(generate_page(seed + i) for i in range(count)), strict=True)
    return spark.createDataFrame(pa.table({"html": html, "main_text": main_text}))


def generate_page(seed: int) -> tuple[str, str]:
    """Generate one page and return its HTML and main text."""
    builder = _PageBuilder(Random(seed), _STYLES[seed % len(_STYLES)])
    return builder.whole(), "\n".join(builder.main_blocks)


class _PageBuilder:
    def __init__(self, random: Random, style: str):
        self.random, self.style = random, style
        self.paragraph = random.choice(_PARAGRAPH_TEMPLATES).format
        self.clutter = random.choice([0.15, 0.7, 0.9])
        self.main_blocks: list[str] = []

    def whole(self) -> str:
        site_tag = self.random.choice(["div", "div", "h1"])
        header = self.part(
            "header", f"<{site_tag}>{self.link(1, 3)}</{site_tag}>{self.menu()}"
        )
        notice = self.part("notice", f"<p>{self.words(8, 40)} {self.link(1, 2)}</p>")
        teaser = f"<h3>{self.words(1, 3)}</h3>{self.links()}<p>{self.words(5, 40)}</p>"
        form = self.part(
            "form", f"<label>{self.words(2, 12)}</label><input><button>go</button>"
        )
        footer = self.part(
            "footer", f"{self.maybe(self.links())}<p>{self.words(3, 25)}</p>"
        )
        before = header, self.menu(), notice, self.advert()
        extras = [
            self.menu(),
            self.comments(),
            self.part("sidebar", teaser),
            form,
            self.advert(),
        ]
        after = *self.random.sample(extras, len(extras)), footer
        if self.style == "flat":
            before = (header, self.menu())
            after = (self.labelled_links(), self.menu(), footer)
        content = self.article() + "".join(map(self.maybe, after))
        content = self.random.choice([content, f"<div>{content}</div>"])
        return f"<html><body>{''.join(map(self.maybe, before))}{content}</body></html>"

    def article(self) -> str:
        title = f"<h1>{self.main(1, 12)}</h1>" if self.random.random() < 0.9 else ""
        fragments = [
            self.paragraph(self.main(1 if self.style == "elements" else 30, 120))
        ]
        fragments += (self.article_piece() for _ in range(self.random.randint(0, 12)))
        body = "".join(fragments) + self.paragraph(
            self.main(1, self.random.choice([3, 60]))
        )
        if self.random.random() < 0.3:
            title = self.part("heading", title)
            body = f"<div>{body}</div>"
        return self.part("article", title + body)

    def article_piece(self) -> str:
        kinds = (
            "prose",
            "prose",
            "short",
            "heading",
            "list",
            "linked",
            "source",
            "related",
            "inset",
        )
        match self.random.choice(kinds):
            case "short":
                return self.paragraph(self.main(1, 5))
            case "heading":
                return f"<h2>{self.main(1, 8)}</h2>"
            case "list":
                return f"<ul><li>{self.main(1, 15)}<li>{self.main(1, 15)}</ul>"
            case "linked":
                plain_text = self.words(1, 30)
                link_text = self.words(1, 8)
                self.main_blocks.append(f"{plain_text} {link_text}")
                return self.paragraph(f'{plain_text} <a href="/">{link_text}</a>')
            case "source":
                before = self.main(1, 60)
                link_text = self.main(1, 12)
                after = self.main(1, 60)
                return (
                    f'<p>{before}</p><p><a href="/">{link_text}</a></p><p>{after}</p>'
                )
            case "related":
                return f"{self.labelled_links()}<p>{self.main(5, 60)}</p>"
            case "inset" if self.style in ("elements", "classes"):
                return self.random.choice([self.advert, self.menu, self.comments])()
        return self.paragraph(self.main(10, 150))

    def comments(self) -> str:
        def render_comment() -> str:
            author = self.random.choice([self.link, self.words])(1, 3)
            return f"<div><div>{author}</div><p>{self.words(2, 60)}</p></div>"

        comments_html = "".join(
            render_comment() for _ in range(self.random.randint(1, 5))
        )
        return self.part("comments", f"<h3>{self.words(1, 2)}</h3>{comments_html}")

    def advert(self) -> str:
        return self.part("advert", self.random.choice([self.link, self.words])(3, 20))

    def menu(self) -> str:
        return self.part("menu", self.links())

    def part(self, section: str, inner_html: str) -> str:
        element, css_class = _PAGE_SECTIONS[section]
        if self.style == "flat":
            return inner_html
        if self.style == "elements":
            return f"<{element}>{inner_html}</{element}>"
        css_class = (
            css_class if self.style == "classes" else f"c{self.random.getrandbits(20)}"
        )
        return f'<div class="{css_class}">{inner_html}</div>'

    def labelled_links(self) -> str:
        return f"<h4>{self.words(1, 3)}</h4>{self.links()}"

    def links(self) -> str:
        items = (
            f"<li>{self.link(1, 6)}</li>" for _ in range(self.random.randint(2, 6))
        )
        return f"<ul>{''.join(items)}</ul>"

    def link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self.words(min_words, max_words)}</a>'

    def main(self, min_words: int, max_words: int) -> str:
        self.main_blocks.append(self.words(min_words, max_words))
        return self.main_blocks[-1]

    def words(self, min_words: int, max_words: int) -> str:
        count = self.random.randint(min_words, max_words)
        return " ".join([f"w{self.random.getrandbits(48):x}", *["word"] * (count - 1)])

    def maybe(self, markup: str) -> str:
        return markup if self.random.random() < self.clutter else ""
