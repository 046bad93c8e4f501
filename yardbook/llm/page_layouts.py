"""Generate training data for the block labeller from unlabelled pages.

Labels are inferred from semantic markup where a page uses it for its article. The sampled text is
also rendered in many synthetic layouts, whose labels are known by construction, so that the model
does not depend on that markup.
"""

import random
from collections.abc import Iterator, Sequence
from html import escape

from yardbook.llm.html_blocks import Page, parse_page

LabelledPage = tuple[Page, list[bool]]

# Maps each kind of boilerplate to its tag, common class names, and typical phrases.
_BOILERPLATE = {
    "menu": (
        "nav",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination",
        "Home|About",
    ),
    "header": (
        "header",
        "header masthead topbar logo banner",
        "Skip to content|Sign in",
    ),
    "footer": (
        "footer",
        "footer colophon copyright contentinfo legal",
        "©|Privacy policy|Terms",
    ),
    "sidebar": (
        "aside",
        "sidebar side widget related recommended complementary",
        "Read more",
    ),
    "notice": (
        "dialog",
        "cookie cookies consent gdpr notice alert popup modal",
        "We use cookies.",
    ),
    "advert": (
        "div",
        "ad ads adsbygoogle advert advertisement sponsor sponsored promo",
        "Advert",
    ),
    "sharing": ("div", "share social tags toolbar", "Share this|Follow us"),
    "form": (
        "form",
        "newsletter subscribe signup search login",
        "Subscribe|Your email",
    ),
    "comments": (
        "section",
        "comment comments replies reply discussion disqus",
        "Leave a reply",
    ),
}
_CONTENT_NAMES = "article content entry main post story text".split()
_NEUTRAL_NAMES = (
    "area block body box col container inner item list page row site wrapper".split()
)
_WRAPPER_NAMES = "sidebar side menu nav header footer ads".split()
_BOILERPLATE_PHRASES = [
    phrase for *_, phrases in _BOILERPLATE.values() for phrase in phrases.split("|")
]
_CONTENT_MARKS = {"article", "main"}
_BOILERPLATE_MARKS = {
    "nav",
    "footer",
    "aside",
    "dialog",
    "form",
    "button",
    "select",
    "svg",
} | {f".{name}" for _, names, _ in _BOILERPLATE.values() for name in names.split()}

_FILLER = (
    "The players walked on to the next tee, and the crowd followed them in the rain."
)
_MAX_PARAGRAPH_LENGTH = 400

# Flags the main-text blocks of a synthetic page. Removed once the labels have been extracted.
_MAIN_TEXT_SENTINEL = "\ue000"


def generate_labelled_pages(
    htmls: Sequence[str], num_layouts: int, seed: int = 0
) -> Iterator[LabelledPage]:
    """Yield pages labelled by semantic markup, then ``num_layouts`` synthetic pages of input text."""
    corpus = [_FILLER]
    for page in map(parse_page, htmls):
        corpus += [
            text
            for text in page.texts
            if " " in text and _MAIN_TEXT_SENTINEL not in text
        ]
        if any(labels := infer_semantic_labels(page)):
            yield page, labels
    rng = random.Random(seed)
    for _ in range(num_layouts):
        page = parse_page(_Layout(rng, corpus).page())
        labels = [_MAIN_TEXT_SENTINEL in text for text in page.texts]
        yield page._replace(
            texts=[text.replace(_MAIN_TEXT_SENTINEL, "") for text in page.texts]
        ), labels


def infer_semantic_labels(page: Page) -> list[bool]:
    """Return whether each block is inside ``article`` or ``main`` and outside all boilerplate."""
    in_content, in_boilerplate = [False], [False]
    for parent, marks in zip(page.parents[1:], page.marks[1:]):
        in_content.append(in_content[parent] or marks[0] in _CONTENT_MARKS)
        in_boilerplate.append(
            in_boilerplate[parent] or not _BOILERPLATE_MARKS.isdisjoint(marks)
        )
    return [in_content[leaf] and not in_boilerplate[leaf] for leaf in page.leaves]


class _Layout:
    """Builder for a random page whose sections are identified by tags, classes, or neither."""

    def __init__(self, rng: random.Random, corpus: Sequence[str]):
        self._chance, self._prose = rng, corpus
        self._style = rng.choices(["tags", "classes", "unnamed"], [4, 4, 2])[0]
        self._is_table = self._style == "classes" and self._happens(0.15)

    def page(self) -> str:
        body = self._body() if self._happens(0.75) else self._fragment()
        return (
            f"<html><body>{self._wrapped(body)}</body></html>"
            if self._happens(0.7)
            else body
        )

    def _fragment(self) -> str:
        """Generate a partial page: only boilerplate, or only an article, block or line of text."""
        if self._happens(0.5):
            return self._some(" ".join(_BOILERPLATE), [1, 1, 3])
        line = _MAIN_TEXT_SENTINEL + self._words(self._chance.choice([3, 40]))
        return self._chance.choice(
            [line, f"<p>{line}</p>", self._main_block(), self._article()]
        )

    def _body(self) -> str:
        before = self._some(
            "header menu notice advert form sidebar", [0, 0, 1, 2, 2, 3, 4]
        )
        after = self._some(
            "sharing comments sidebar advert form menu notice", [0, 0, 1, 2, 3]
        )
        # When a semantic tag identifies the article, even unmarked text outside it is boilerplate.
        if self._style == "tags" and self._happens(0.3):
            unmarked = f"<div><h3>{self._words(4)}</h3><p>{self._words(60)}</p></div>"
            before, after = (
                (before, after + unmarked) if self._happens(0.7) else (unmarked, after)
            )
        body = (
            before
            + self._wrapped(self._article() + after)
            + self._some("footer", [0, 1, 1])
        )
        if self._is_table:
            body = f"<table><tr>{body}</tr></table>"
        if before and self._happens(0.15):
            return self._element(
                *self._chance.choice([("form", []), ("div", _WRAPPER_NAMES)]), body
            )
        return body

    def _article(self) -> str:
        heading = (
            f"<h1>{_MAIN_TEXT_SENTINEL}{self._words(12)}</h1>"
            if self._happens(0.7)
            else ""
        )
        if self._style == "tags" and self._happens(0.2):
            heading = f"<header>{heading}</header>"
        parts = [
            self._main_block()
            for _ in range(self._chance.choice([1, 1, 2, 3, 5, 8, 16]))
        ]
        allow_boilerplate = self._style != "unnamed" and not self._is_table
        for _ in range(self._chance.choice([0, 0, 1, 2]) if allow_boilerplate else 0):
            boilerplate = self._some(
                "advert sharing sidebar form notice comments menu footer", [1]
            )
            parts.insert(self._chance.randint(0, len(parts)), boilerplate)
        if self._happens(0.25):
            parts.insert(self._chance.randint(0, len(parts)), self._unread())
        content = heading + self._wrapped("".join(parts))
        if self._style == "tags":
            for tag in self._chance.choice(
                [["article"], ["main"], ["article", "main"]]
            ):
                content = self._element(
                    tag, _CONTENT_NAMES if self._happens(0.3) else [], content
                )
        elif self._is_table:
            content = self._element(
                "td", _CONTENT_NAMES if self._happens(0.5) else [], content
            )
        elif self._style == "classes":
            content = self._element(
                "div", _CONTENT_NAMES if self._happens(0.8) else [], content
            )
        return content

    def _unread(self) -> str:
        """Generate non-content text for an article: a hidden element, form control or SVG."""
        text = self._words(20)
        tag = self._chance.choice(["div", "p", "span"])
        return self._chance.choice(
            [
                f"<{tag} hidden>{text}</{tag}>",
                f"<div hidden><p>{text}</p></div>",
                f"<button>{text}</button>",
                f"<select><option>{text}</select>",
                f"<svg><text>{text}</text></svg>",
            ]
        )

    def _main_block(self) -> str:
        text = _MAIN_TEXT_SENTINEL + self._words(
            self._chance.choice([3, 15] + 4 * [_MAX_PARAGRAPH_LENGTH])
        )
        if self._happens(0.15):
            text += f' <a href="/">{self._words(3)}</a> {self._words(30)}'
        if self._happens(0.05):
            text += " " + self._chance.choice(_BOILERPLATE_PHRASES)
        if self._happens(0.65):
            return f"<p>{text}</p>"
        short_text = _MAIN_TEXT_SENTINEL + self._words(8)
        return self._chance.choice(
            [
                f"<hr>{text}<hr>",
                f"<div>{text}</div>",
                f"<h2>{short_text}</h2><p>{text}</p>",
                f"<section><h3>{short_text}</h3><p>{text}</p></section>",
                f"<blockquote><p>{text}</p></blockquote>",
                f"<pre>{text}</pre>",
                f"<ul><li>{short_text}<li>{text}</ul>",
                f"<ol><li>{text}<li>{short_text}</ol>",
                f"<table><tr><th>{short_text}<td>{text}</table>",
                f"<figure><figcaption>{short_text}</figcaption></figure>",
            ]
        )

    def _some(self, kinds: str, counts: Sequence[int]) -> str:
        sampled_kinds = self._chance.sample(kinds.split(), self._chance.choice(counts))
        return "".join(map(self._furniture, sampled_kinds))

    def _furniture(self, kind: str) -> str:
        tag, class_names, phrases = _BOILERPLATE[kind]
        phrase = self._chance.choice(phrases.split("|"))
        links = [
            f'<a href="/">{self._words(4)}</a>'
            for _ in range(self._chance.randint(2, 6))
        ]
        text = self._words(self._chance.choice([8, 30, 100]))
        link_variants = [
            f"<ul><li>{'<li>'.join(links)}</ul>",
            " | ".join(links),
            f"{phrase} {links[0]}",
        ]
        if self._style == "unnamed":
            return f"<div>{self._chance.choice(link_variants)}</div>"
        text_variants = [
            text,
            f"<p>{text}</p>",
            f"<h3>{phrase}</h3><p>{text}<p>{self._words(40)}</p>",
        ]
        variant_by_kind = {
            "header": f"<h1>{self._words(4)}</h1><p>{self._words(10)}</p>",
            "form": f"<label>{text}</label><input><button>{phrase}</button>",
            "comments": f"<h2>{phrase}</h2><article><div>{links[0]}</div><p>{text}</p></article>",
        }
        content = self._wrapped(
            self._chance.choice(
                [*link_variants, *text_variants, variant_by_kind.get(kind, text)]
            )
        )
        if (
            self._style == "tags"
            and tag in _BOILERPLATE_MARKS | {"header"}
            and self._happens(0.7)
        ):
            return self._element(tag, [], content)
        if self._is_table:
            return self._element("td", class_names.split(), content)
        if kind == "advert" and self._happens(0.2):
            return self._element(
                self._chance.choice(["ins", "span"]), ["ad", "sponsored"], text
            )
        return self._element(
            tag if self._happens(0.2) else "div", class_names.split(), content
        )

    def _wrapped(self, content: str) -> str:
        if self._happens(0.7):
            return content
        return self._element(
            "div" if self._happens(0.7) else "section", _NEUTRAL_NAMES, content
        )

    def _element(self, tag: str, class_names: Sequence[str], content: str) -> str:
        class_name = self._chance.choice(class_names) if class_names else ""
        if class_name and self._happens(0.3):
            class_name += "-" + self._chance.choice(_NEUTRAL_NAMES + _CONTENT_NAMES)
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def _words(self, max_words: int) -> str:
        count = self._chance.randint(1, max_words)
        return escape(
            " ".join(self._chance.choice(self._prose).split(" ", count)[:count])
        )

    def _happens(self, probability: float) -> bool:
        return self._chance.random() < probability
