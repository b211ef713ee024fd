"""Synthetic labelled pages for training main-text extraction without hand-labelled data.

Pages consist of filler words in common web layouts. A layout marks its sections with semantic tags,
descriptive class names, or neither, so the model must also learn from page structure.
"""

from __future__ import annotations

from collections.abc import Callable
from random import Random

from fraudmart.llm.html_blocks import ROLE_KEYWORDS

_SEMANTIC_TAGS = {
    "content": "article",
    "footer": "footer",
    "form": "form",
    "header": "header",
    "menu": "nav",
    "sidebar": "aside",
}


def generate_layout_examples(count: int, seed: int = 0) -> list[tuple[str, str]]:
    """Generate ``count`` pairs of HTML and its main text, with one text block per line."""
    rng = Random(seed)
    return [_LayoutGenerator(rng).page() for _ in range(count)]


class _LayoutGenerator:
    def __init__(self, rng: Random):
        self.random, self.main_blocks = rng, []
        self.tag_chance, self.name_chance = rng.choice(
            [(1, 0.9), (1, 0.9), (0.7, 0.5), (0, 1), (0, 0.7), (0, 0)]
        )

    def page(self) -> tuple[str, str]:
        main_column = self.article() + self.some(
            self.advert, self.links, self.comments, self.form
        )
        if self.chance(0.4):
            tag = "main" if self.chance(self.tag_chance) else "div"
            main_column = self.part("content", main_column, tag)
        columns = [main_column, self.sidebar() if self.chance(0.7) else ""]
        self.random.shuffle(columns)
        wrapper = self.random.choices(
            [
                "{}{}",
                "<div>{}{}</div>",
                '<div class="with-sidebar">{}{}</div>',
                "<form>{}{}</form>",
                "<table><tr><td>{}</td><td>{}</td></tr></table>",
            ],
            [10, 6, 1, 1, 2],
        )[0]
        top = self.some(self.notice, self.header, self.menu, self.advert, chance=0.7)
        bottom = self.some(self.footer, chance=0.9) + self.some(self.notice, chance=0.2)
        return top + wrapper.format(*columns) + bottom, "\n".join(self.main_blocks)

    def article(self) -> str:
        heading_tag = self.random.choice(["h1"] * 8 + ["h2", None])
        headline = self.main(heading_tag, 1, 12) if heading_tag else ""
        if self.chance(0.2):
            headline = self.part("header", headline)
        if self.chance(0.06):
            return self.part("content", headline + self.main("span", 30, 300))
        paragraph_tag = "div" if self.chance(0.1) else "p"
        passages = [
            self.passage(paragraph_tag)
            for _ in range(self.random.choice([1, 1, 2, 3, 4]))
        ]
        wrapper = self.random.choice(
            ["{}"] * 6 + ["<section>{}</section>", "<div>{}</div>"]
        )
        boilerplate = (self.advert, self.links, self.form, self.notice, self.hidden)
        body = "".join(
            wrapper.format(passage) + self.some(*boilerplate, chance=0.07)
            for passage in passages
        )
        if self.chance(0.25):
            body = self.part("content", body, "div")
        trailer = self.some(
            self.menu, self.footer, self.sidebar, self.comments, chance=0.1
        )
        return self.part("content", headline + body + trailer)

    def passage(self, paragraph_tag: str) -> str:
        heading = self.some(
            lambda: self.main(self.random.choice(["h2", "h3", "h4"]), 1, 8)
        )
        max_words = self.random.choice([6, 30, 90, 90])
        text = self.several(lambda: self.main(paragraph_tag, 1, max_words), 1, 4)
        list_template = self.random.choice(["<ul>{}</ul>", "<ol>{}</ol>"])

        def make_table_row() -> str:
            return f"<tr>{self.main('th', 1, 3)}{self.main('td', 1, 6)}</tr>"

        extras = self.some(
            lambda: list_template.format(
                self.several(lambda: self.main("li", 1, 14), 2, 4)
            ),
            lambda: f"<blockquote>{self.main('p', 4, 40)}</blockquote>",
            lambda: self.main(self.random.choice(["blockquote", "pre"]), 3, 40),
            lambda: f"<figure><img>{self.main('figcaption', 2, 12)}</figure>",
            lambda: f"<dl>{self.main('dt', 1, 3)}{self.main('dd', 3, 20)}</dl>",
            lambda: f"<table>{self.several(make_table_row, 1, 3)}</table>",
            chance=0.08,
        )
        return heading + text + extras

    def header(self) -> str:
        title = self.block(
            self.random.choice(["div", "h1", "h2"]), 1, 3, self.chance(0.5)
        )
        return self.part(
            "header", title + self.some(lambda: self.block("p", 3, 14), self.menu)
        )

    def menu(self) -> str:
        if self.chance(0.3):
            return self.part(
                "menu", self.several(lambda: f"<a>{self.words(1, 2)}</a> | ", 2, 6)
            )
        items = self.several(lambda: self.block("li", 1, 2, self.chance(0.95)), 1, 6)
        return self.part("menu", f"<ul>{items}</ul>")

    def links(self) -> str:
        items = self.several(lambda: self.block("li", 2, 12, linked=True), 2, 4)
        return self.part(
            "sidebar", self.some(lambda: self.block("h3", 1, 3)) + f"<ul>{items}</ul>"
        )

    def sidebar(self) -> str:
        def make_teaser() -> str:
            text = self.block("h3", 2, 8, self.chance(0.7)) + self.block("p", 8, 50)
            return self.part("content", text) if self.chance(0.3) else text

        return self.part(
            "sidebar",
            self.several(make_teaser, 0, 2) + self.some(self.links, self.advert),
        )

    def advert(self) -> str:
        return self.part("advert", self.loose_text(2, 30))

    def notice(self) -> str:
        button = self.some(lambda: self.block("button", 1, 2))
        return self.part("notice", self.loose_text(6, 45) + button)

    def hidden(self) -> str:
        return f"<div hidden>{self.loose_text(2, 40)}</div>"

    def form(self) -> str:
        fields = f"{self.block('label', 1, 4)}<input>{self.block('button', 1, 2)}"
        return self.part(
            "form", self.some(lambda: self.block("p", 4, 25)) + fields, "form"
        )

    def comments(self) -> str:
        tag = self.random.choice(
            ["div", "div", "li", "article" if self.tag_chance else "div"]
        )
        has_author = self.chance(0.7)
        is_wrapped = self.chance(0.8)
        text_tag = "span" if is_wrapped and self.chance(0.2) else "p"

        def make_comment() -> str:
            author = self.block("div", 1, 4, self.chance(0.5)) if has_author else ""
            text = author + self.block(text_tag, 3, 80)
            return self.part("comments", text, tag) if is_wrapped else text

        heading = self.some(lambda: self.block("h3", 1, 2))
        outer_tag = "section" if self.chance(self.tag_chance / 2) else "div"
        return self.part(
            "comments", heading + self.several(make_comment, 1, 4), outer_tag
        )

    def footer(self) -> str:
        copyright_sign = "© " if self.chance(0.5) else ""
        return self.part(
            "footer",
            self.some(self.menu, chance=0.3) + copyright_sign + self.loose_text(2, 30),
        )

    def part(self, role: str, inner_html: str, tag: str | None = None) -> str:
        """Wrap ``inner_html``, marking its role by tag or class with this layout's probabilities."""
        tag = tag or (
            _SEMANTIC_TAGS.get(role, "div") if self.chance(self.tag_chance) else "div"
        )
        css_class = (
            self.random.choice(ROLE_KEYWORDS[role].split())
            if self.chance(self.name_chance)
            else ""
        )
        return f'<{tag} class="{css_class}">{inner_html}</{tag}>'

    def main(self, tag: str, min_words: int, max_words: int) -> str:
        text = self.words(min_words, max_words)
        self.main_blocks.append(text)
        link_end = self.random.randint(0, len(text)) if self.chance(0.12) else 0
        return f"<{tag}><a>{text[:link_end]}</a>{text[link_end:]}</{tag}>"

    def block(
        self, tag: str, min_words: int, max_words: int, linked: bool = False
    ) -> str:
        text = self.words(min_words, max_words)
        return f"<{tag}><a>{text}</a></{tag}>" if linked else f"<{tag}>{text}</{tag}>"

    def loose_text(self, min_words: int, max_words: int) -> str:
        return self.block(
            self.random.choice(["span", "p"]), min_words, max_words, self.chance(0.2)
        )

    def words(self, min_words: int, max_words: int) -> str:
        count = self.random.randint(min_words, max_words)
        period = "." if self.chance(0.8 if max_words > 14 else 0.3) else ""
        return self.random.randbytes(3 * count).hex(" ", 3) + period

    def some(self, *factories: Callable[[], str], chance: float = 0.4) -> str:
        return "".join(factory() for factory in factories if self.chance(chance))

    def several(
        self, factory: Callable[[], str], min_count: int, max_count: int
    ) -> str:
        return "".join(
            factory() for _ in range(self.random.randint(min_count, max_count))
        )

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability
