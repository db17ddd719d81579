"""Training data for the block classifier: weak labels derived from markup, and synthetic layouts.

Crawled pages are unlabelled, but many have semantic markup for the article or the boilerplate.
A sample may cover only a few templates, so it is augmented by rendering its texts in random
layouts. Some of these have no markup cues and others have misleading or unknown ones, so that the
cues alone do not leak the labels.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from html import escape
from random import Random

from wiredesk.llm.kernels.blocks import (
    ARTICLE,
    CONTENT,
    CONTENT_NAMES,
    FURNITURE,
    BOILERPLATE_NAMES,
    BOILERPLATE_TAGS,
    HEADINGS,
    Block,
    parse_blocks,
)

LabelledPage = tuple[list[Block], list[bool]]

_MAX_LINK_DENSITY = 0.7
_EMBED_TEMPLATES = [
    "<pre>{}</pre>",
    "<blockquote>{}</blockquote>",
    "<figure><figcaption>{}</figcaption></figure>",
    "<table><tbody><tr><td>{}</td></tr></tbody></table>",
]
# Markup for an article paragraph. Entries are repeated to weight the sampling.
_PARAGRAPH_TEMPLATES = ["<p>{}</p>"] * 8 + [
    '<p class="lead">{}</p>',
    '<p><span class="text">{}</span></p>',
    "{}<hr>",
    "<div>{}</div>",
    "<h2>{}</h2>",
    "<h3>{}</h3>",
    "<h4>{}</h4>",
    "<ul><li>{}</li></ul>",
    "<ol><li>{}</li></ol>",
    "<dl><dd>{}</dd></dl>",
    "<section><p>{}</p></section>",
    *_EMBED_TEMPLATES,
]
_MENU_ITEM_TEMPLATES = [
    "<ul><li>{}</li></ul>",
    "{} ",
    "<table><tr><td>{}</td></tr></table>",
]
# Sentinel prepended to article text to identify its blocks after the generated page is parsed.
_LABEL_MARKER = "\ue000"


def label_by_markup(blocks: list[Block]) -> list[bool]:
    """Label the main content blocks using markup cues, falling back to text density."""
    candidates = [
        block
        for block in blocks
        if not block.element.path & FURNITURE
        and (block.link_share <= _MAX_LINK_DENSITY or block.holder.tag in HEADINGS)
    ]
    cue_matches = (
        [block for block in candidates if block.element.path & cue]
        for cue in (ARTICLE, CONTENT)
    )
    content_ids = {
        id(block)
        for block in next(filter(None, cue_matches), None)
        or _find_densest_blocks(candidates)
    }
    return [id(block) in content_ids for block in blocks]


def generate_synthetic_page(
    article_texts: list[str], filler_texts: list[str], rng: Random
) -> LabelledPage:
    """Generate a random labelled page from ``article_texts``, padded with ``filler_texts``."""
    blocks = parse_blocks(
        _PageGenerator(article_texts, filler_texts, rng, rng.random() < 0.8).page()
    )
    labels = [block.text.startswith(_LABEL_MARKER) for block in blocks]
    for block in blocks:
        block.text = block.text.removeprefix(_LABEL_MARKER)
    return blocks, labels


def generate_filler_texts(rng: Random, count: int = 200) -> list[str]:
    """Generate paragraphs of random words as a fallback for samples with no text."""
    lengths = (rng.randint(3, 120) for _ in range(count))
    return [" ".join(_random_word(rng) for _ in range(length)) for length in lengths]


@dataclass(frozen=True)
class _PageGenerator:
    """Generates one random page. Tags and class names are semantic only if ``is_marked`` is set."""

    article: list[str]
    others: list[str]
    random: Random
    is_marked: bool

    def page(self) -> str:
        has_content_cue = self.is_marked and self._chance(0.75)
        main = (
            self._content_box(self._body())
            if has_content_cue
            else self._box(self._body())
        )
        if self.is_marked and self._chance(0.1):
            main = ""
        elif has_content_cue:
            # Text without a cue counts as boilerplate only when the article has a content cue.
            distractors = [
                self._box(self._paragraphs(2)) for _ in range(self.random.randrange(3))
            ]
            main = "".join(
                self.random.sample([main, *distractors], len(distractors) + 1)
            )
            main += self._comments() * self._chance(0.2)
        if main and self._chance(0.4):
            tag = "main" if self.is_marked and self._chance(0.5) else None
            main = self._box(self._surrounded(main), tag=tag)
        body = self._surrounded(main)
        if main and self._chance(0.1):
            body = self.random.choice(
                [f"<form>{body}</form>", self._box(body, self._remark())]
            )
        return self.random.choice(["<html><body>", "<body>", ""]) + body

    def _body(self) -> str:
        level = self.random.choice("1112")
        title = (
            f"<h{level}>{_LABEL_MARKER}{self._phrase(self.article, 12)}</h{level}>"
            * self._chance(0.8)
        )
        templates = _PARAGRAPH_TEMPLATES if self._chance(0.6) else ["<p>{}</p>"]
        if self._chance(0.1):
            templates = [
                self._box(self.random.choice(["{}", "<p>{}</p>"]), self._word())
            ]
        parts = []
        for _ in range(self.random.randint(not title, 8)):
            parts.append(self.random.choice(templates).format(self._wording()))
            if parts[-1].startswith("<p>") and self._chance(0.35):
                parts.append(self._unknown_box())
            if self.is_marked and self._chance(0.12):
                parts.append(self._furniture())
        text = "".join(parts) + self._comments() * (
            self.is_marked and self._chance(0.2)
        )
        if self._chance(0.25):
            has_content_cue = self.is_marked and self._chance(0.6)
            text = (
                self._content_box(text)
                if has_content_cue
                else self._box(text, self._word())
            )
        return title + text

    def _wording(self) -> str:
        text = self.random.choice(self.article)
        link = f" <a href>{self._phrase([text], 3)}</a>" * self._chance(0.2)
        return (
            _LABEL_MARKER
            + (escape(text) if self._chance(0.7) else self._phrase([text], 4))
            + link
        )

    def _unknown_box(self) -> str:
        """Generate a randomly named in-article container. Only short promos are boilerplate."""
        if self._chance(0.6):
            template = self.random.choice(["{}", "<p>{}</p>"] * 2 + ["<a href>{}</a>"])
            tag = self.random.choice(["div", "div", "div", "span", "ins"])
            return self._box(
                template.format(self._phrase(self.others, 12)), self._word(), tag
            )
        if self._chance(0.5):
            return self._box(
                self.random.choice(_EMBED_TEMPLATES).format(self._wording()),
                self._word(),
            )
        if self._chance(0.3):
            items = "".join(
                f"<li>{self._wording()}" for _ in range(self.random.randint(2, 4))
            )
            return self._box(items, self._word(), self.random.choice(["ul", "ol"]))
        passage = escape(" ".join(self.random.choices(self.article, k=3)))
        heading = (
            f"<h2>{_LABEL_MARKER}{self._phrase(self.article, 5)}</h2>"
            * self._chance(0.5)
        )
        return self._box(f"{heading}<p>{_LABEL_MARKER}{passage}</p>", self._word())

    def _comments(self) -> str:
        tag, item_template = self.random.choice(
            [("ol", "<li>{}"), ("div", "{}"), ("div", self._box("{}"))]
        )
        has_authors = self._chance(0.5)
        markup = f"<h3>{self._phrase(self.others, 3)}</h3>" * self._chance(0.4)
        for _ in range(self.random.randint(1, 5)):
            author = f"<div>{self._phrase(self.others, 3)}</div>" * has_authors
            text_template = self.random.choice(["<p>{}</p>", "<p>{}</p>", "{}<hr>"])
            markup += item_template.format(
                author + text_template.format(self._phrase(self.article, 200))
            )
        return self._box(markup, self._furniture_name(), tag)

    def _furniture(self) -> str:
        item_template = self.random.choice(_MENU_ITEM_TEMPLATES).format(
            "<a href>{}</a>"
        )
        links = (self._phrase(self.others, 5) for _ in range(self.random.randint(1, 6)))
        note = self.random.choice(["{}", "<p>{}</p>"]).format(
            self._phrase(self.others, 12)
        )
        variants = ["".join(map(item_template.format, links)), note]
        if not self.is_marked:
            return self._box(self.random.choice(variants))
        paragraphs = self._paragraphs(4)
        variants.append(self.random.choice([paragraphs, self._content_box(paragraphs)]))
        content = self.random.choice(variants)
        if self._chance(0.4):
            return self._box(content, tag=self.random.choice(BOILERPLATE_TAGS))
        tag = self.random.choice(["span", "ins"]) if self._chance(0.15) else None
        return self._box(content, self._furniture_name(), tag)

    def _furniture_name(self) -> str:
        """Return a common boilerplate class name, either unchanged, suffixed or misspelled."""
        name = self.random.choice(BOILERPLATE_NAMES)
        misspelled = name[:-1] + self._word() if len(name) > 4 else name
        return self.random.choice([name, name, name + self._word(), misspelled])

    def _remark(self) -> str:
        """Return a modifier class name with a boilerplate keyword, such as ``has-comments``."""
        return "-".join(self.random.sample([self._word(), self._furniture_name()], 2))

    def _content_box(self, content: str) -> str:
        classes = [
            self.random.choice(CONTENT_NAMES),
            self._remark() * self._chance(0.3),
        ]
        if self._chance(0.5):
            return self._box(content, " ".join(classes[self._chance(0.7) :]), "article")
        return self._box(content, " ".join(classes))

    def _box(self, content: str, class_name: str = "", tag: str | None = None) -> str:
        classes = " ".join(
            [class_name, *(self._word() for _ in range(self.random.randrange(3)))]
        )
        tag = tag or self.random.choice(["div", "div", "div", "section"])
        return f'<{tag} class="{classes}">{content}</{tag}>'

    def _surrounded(self, content: str) -> str:
        counts = self.random.choices(range(3), k=2)
        return content.join(
            "".join(self._furniture() for _ in range(count)) for count in counts
        )

    def _paragraphs(self, max_count: int) -> str:
        templates = self.random.choices(
            [*_PARAGRAPH_TEMPLATES, "<h1>{}</h1>"], k=self.random.randint(1, max_count)
        )
        texts = self.random.choice([self.others, self.article])
        return "".join(
            template.format(self._phrase(texts, 200)) for template in templates
        )

    def _phrase(self, texts: list[str], max_words: int) -> str:
        words = self.random.choice(texts).split()
        return escape(" ".join(words[: self.random.randint(1, max_words)]))

    def _word(self) -> str:
        return _random_word(self.random)

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability


def _random_word(rng: Random) -> str:
    return "".join(rng.choices("bcdfghjklm", k=rng.randint(2, 8)))


def _find_densest_blocks(blocks: list[Block]) -> list[Block]:
    """Return titles and blocks up to two levels below the element with the most paragraph text."""
    char_counts = Counter()
    for block in blocks:
        element = block.holder
        char_counts[element.parent if element.tag == "p" else element] += len(
            block.text
        )
    densest = max(char_counts, key=char_counts.get, default=None)

    def is_main_content(block: Block) -> bool:
        element = block.holder
        parent = block.holder.parent
        return element.tag == "h1" or densest in (
            element,
            parent,
            parent and parent.parent,
        )

    return list(filter(is_main_content, blocks))
