"""Labelled training pages for the default block classifier.

A few are written and labelled by hand. The rest are generated at random from common page components, so that the
decision tree sees each component at many lengths, in many contexts, and with varying amounts of semantic markup. The
classifier uses word counts rather than the words themselves, so the generated text is filler.
"""

import random
import re
from collections.abc import Callable
from importlib.resources import files

# Prefix that labels a block as main text.
MAIN_TEXT_MARKER = "¶"

_NAME_ATTRIBUTE_PATTERN = re.compile(r' (?:class|id|role)="[^"]*"')
_LAYOUT_TAG_PATTERN = re.compile(
    r"<(/?)(?:article|aside|div|footer|form|header|main|nav|section)\b([^>]*)>"
)


class _PageGenerator:
    """Generates one synthetic page.

    Components that differ from the main text only by their markup are included only if the page has that markup.
    """

    def __init__(self, seed: int):
        self._rng = random.Random(seed)
        self._is_flat = self._rng.random() < 0.2
        self._has_tags, self._has_names = (
            not self._is_flat and self._rng.random() < 0.55 for _ in range(2)
        )
        self._paragraph_tag = self._any("div", *"ppppp")

    def _any(self, *options: str) -> str:
        return self._rng.choice(options)

    def _maybe(self, probability: float, fragment: str) -> str:
        return fragment if self._rng.random() < probability else ""

    def _several(self, max_count: int, make_fragment: Callable[[], str]) -> str:
        return "".join(make_fragment() for _ in range(self._rng.randint(1, max_count)))

    def _words(self, min_words: int, max_words: int) -> str:
        count = round(min_words * (max_words / min_words) ** self._rng.random())
        return f"w{self._rng.getrandbits(32)}" + " w" * (count - 1)

    def _block(self, tag: str, min_words: int, max_words: int, marker: str = "") -> str:
        return f"<{tag}>{marker}{self._words(min_words, max_words)}</{tag}>"

    def _link(self, max_words: int = 3) -> str:
        return f"<a href=x>{self._words(1, max_words)}</a>"

    def _links(self, max_words: int = 3) -> str:
        list_items = self._several(
            7, lambda: f"<li>{self._link(max_words)}{self._maybe(0.1, ' (4)')}</li>"
        )
        return self._any(
            f"<ul>{list_items}</ul>",
            f"<p>{self._several(5, lambda: self._link(max_words) + ' ')}</p>",
        )

    def _box(self, tags: str, names: str, content: str) -> str:
        tag = self._any(*tags.split())
        return f'<{tag} {self._any("class", "class", "id")}="{self._any(*names.split())}">{content}</{tag}>'

    def _blurb(self, tags: str, names: str, max_words: int = 40) -> str:
        text = self._words(2, 8 if self._is_flat else max_words) + self._maybe(
            0.3, f" {self._link()}"
        )
        return self._box(
            tags,
            names,
            self._any(text, f"<p>{text}</p>", f"<p>{text}</p>{self._links()}"),
        )

    def _captioned_links(self) -> str:
        return self._maybe(0.7, self._block(self._any("h3", "p"), 1, 4)) + self._links(
            self._rng.choice([3, 9])
        )

    def _paragraph(self, min_words: int = 1) -> str:
        words = self._words(max(min_words, self._rng.choice([1, 12, 20])), 150)
        inline_link = self._maybe(0.2, " " + self._link(words.count(" ") // 2 + 1)) * (
            words.count(" ") > 3
        )
        return f"<{self._paragraph_tag}>{MAIN_TEXT_MARKER}{words}{inline_link}</{self._paragraph_tag}>"

    def _advert(self) -> str:
        text_ad = self._box("p", "ad sponsored", self._words(2, 20))
        return (
            self._any(text_ad, self._blurb("div", "ad ad-slot inline-promo newsletter"))
            * self._has_names
        )

    def _story_part(self) -> str:
        heading = self._block(self._any("h2", "h3"), 1, 9, MAIN_TEXT_MARKER)
        items, cells = (
            self._several(4, lambda: self._block(tag, 1, 12, MAIN_TEXT_MARKER))
            for tag in ("li", "td")
        )
        section_id = self._any(
            "method",
            "related-work",
            "social-costs",
            "sharing-the-load",
            "history",
            "notice-periods",
        )
        section = f'<section id="{section_id}">{heading}{self._several(3, self._paragraph)}</section>'
        quote = self._any(
            f"<blockquote>{self._paragraph()}</blockquote>",
            self._block("pre", 2, 30, MAIN_TEXT_MARKER),
        )
        parts = [
            heading + self._paragraph(12),
            f"<ul>{items}</ul>",
            f"<table><tr>{cells}</tr></table>",
            section,
            quote,
        ]
        parts += [self._paragraph() for _ in range(9)] + [f"<p>{self._link(9)}</p>"] * (
            not self._is_flat
        )
        parts += [self._advert(), self._advert()]
        return self._any(*parts, *[self._blurb("aside form", "box")] * self._has_tags)

    def _comments(self) -> str:
        def make_comment() -> str:
            author = self._maybe(
                0.6, self._any(f"<p>{self._link()}</p>", self._block("div", 1, 5))
            )
            text = self._several(2, lambda: self._block("p", 3, 160)) + self._maybe(
                0.4, f"<p>{self._link(1)}</p>"
            )
            return self._box(tag, "comment entry item", author + text)

        tag = self._any("article", "div")
        heading = self._maybe(0.6, self._block(self._any("h2", "h3"), 1, 4))
        names = "comments comment-list user-comments replies discussion"
        return self._box(
            "section div", names, heading + self._several(4, make_comment)
        ) * (not self._is_flat)

    def _teasers(self, tags: str, names: str) -> str:
        def make_teaser() -> str:
            heading = self._any(f"<h3>{self._link(9)}</h3>", self._block("h3", 1, 6))
            return self._box(
                "article div", "card teaser", heading + self._block("p", 2, 30)
            )

        cards = self._maybe(0.6, self._block("h3", 1, 4)) + self._several(
            3, make_teaser
        )
        return self._box(
            tags,
            names,
            self._any(self._captioned_links(), *[cards] * (not self._is_flat)),
        )

    def _story(self) -> str:
        title = self._maybe(
            0.9, self._block(self._any("h1", "h1", "h1", "h2"), 1, 25, MAIN_TEXT_MARKER)
        )
        subtitle = self._maybe(0.4, self._block("p", 6, 50, MAIN_TEXT_MARKER))
        header = self._box("header div", "post-header intro", title + subtitle)
        body = self._maybe(0.2, self._advert()) + self._paragraph(
            1 if self._has_tags else 12
        )
        body += self._maybe(0.75, self._several(8, self._story_part))
        wrapped_body = self._box(
            "div section article", "entry-content body widget builder-widget-area", body
        )
        related_links = self._captioned_links()
        footer = self._maybe(
            0.5, self._any(related_links, self._box("div", "share tags", related_links))
        )
        footer += self._maybe(0.2 * self._has_tags, self._blurb("footer", "meta"))
        footer += self._maybe(0.3 * self._has_names, self._comments())
        intro = (
            f"<section>{title}{self._several(4, self._paragraph)}</section>"
            if self._has_tags
            else title
        )
        content = self._any(title, title, title, header, header, intro)
        content += (
            self._any(body, body, body, wrapped_body, f"<div>{wrapped_body}</div>")
            + footer
        )
        tags = (
            "article main"
            if content.startswith("<section")
            else "article article article main div"
        )
        return self._box(tags, "post content story comments-open with-sidebar", content)

    def page(self) -> str:
        logo = self._any(
            f"<h1>{self._link()}</h1>",
            self._block("h1", 1, 3),
            *[self._block("div", 1, 5)] * 3,
        )
        menu = self._box("nav", "menu nav top", self._links())
        sidebar = self._teasers("aside div", "sidebar column")
        top = [
            self._blurb("div", "cookie-notice banner bar"),
            self._box("header", "masthead", logo + menu),
            menu,
        ]
        top += [sidebar, self._blurb("div", "ad promo", 80)]
        after_story = self._maybe(
            0.4, self._teasers("section aside div", "related more")
        )
        after_story += self._maybe(0.5, self._comments())
        content = self._any("{}", "<main>{}</main>", '<div id="page">{}</div>').format(
            self._story() + after_story
        )
        footer = self._links() * self._is_flat + self._blurb(
            "footer", "footer legal", 80
        )
        bottom = [
            sidebar,
            self._blurb("div", "ad notice") * (not self._is_flat),
            footer,
        ]
        boilerplate_rate = self._rng.choice([0, 0.3, 0.5, 0.7])
        page = content.join(
            "".join(self._maybe(boilerplate_rate, part) for part in parts)
            for parts in (top, bottom)
        )
        page = page if self._has_names else _NAME_ATTRIBUTE_PATTERN.sub("", page)
        return (
            page
            if self._has_tags
            else _LAYOUT_TAG_PATTERN.sub(
                "<hr>" if self._is_flat else r"<\1div\2>", page
            )
        )


def generate_labelled_pages(num_synthetic: int = 800) -> list[str]:
    """Return a deterministic list of pages in which each main text block starts with ``MAIN_TEXT_MARKER``."""
    handwritten_html = (
        files(__package__).joinpath("labelled_pages.html").read_text(encoding="utf-8")
    )
    return handwritten_html.split("<!DOCTYPE html>")[1:] + [
        _PageGenerator(seed).page() for seed in range(num_synthetic)
    ]
