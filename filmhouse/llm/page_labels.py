"""Generate weakly supervised training data for the block labeller.

Labels are derived from semantic markup that identifies a page's main content. A crawl may contain few
distinct layouts, so its words are also used to generate synthetic pages with every kind of boilerplate.
Copies with the semantic tags stripped train the labeller to find content on pages without such markup.
"""

from __future__ import annotations

import html
import random
from collections.abc import Sequence

from filmhouse.llm.html_blocks import BIT_BY_NAME, CONTENT_MASK, ROLE_MASK, ROLES, Block

_BOILERPLATE_ROLES = [role for role in ROLES if not BIT_BY_NAME[role] & CONTENT_MASK]
_BOILERPLATE_MASK = ROLE_MASK & ~CONTENT_MASK
# Some sites wrap the whole page in a form, so an outer form alone does not exclude the content inside it.
_CONTENT_EXCLUSION_MASK = _BOILERPLATE_MASK | (
    _BOILERPLATE_MASK & ~BIT_BY_NAME["form"]
) << len(ROLES)

# Boilerplate text common to many sites.
_BOILERPLATE_PHRASES = (
    "We use cookies to improve your experience. Accept all cookies",
    "Copyright © All rights reserved.",
    "Privacy policy | Terms of use | Contact us",
    "Subscribe to our newsletter",
    "Sign in or register",
    "Share this article",
    "Advertisement",
    "Leave a reply",
    "Related posts",
    "Read more",
)
_TEXT_ELEMENTS = (
    "<p>{}</p>",
    "<div>{}</div>",
    "<h2>{}</h2>",
    "<ul><li>{}</li></ul>",
    "<section><p>{}</p></section>",
    "<blockquote>{}</blockquote>",
    "<table><tr><td>{}</td></tr></table>",
    "<figure><figcaption>{}</figcaption></figure>",
    "<h1>{}</h1>",
)
_TEXT_ELEMENT_WEIGHTS = (12, 3, 2, 2, 1, 1, 1, 1, 1)
# Placeholders, in order: leading boilerplate, main content, trailing boilerplate.
_LAYOUT_TEMPLATES = (
    "{}<article>{}</article>{}",
    "<main>{}<article>{}</article>{}</main>",
    "<div class=content>{}<article class=post>{}</article>{}</div>",
    "{}<article><div class=content>{}</div>{}</article>",
    "{}<main>{}{}</main>",
    "{}<div class=content>{}</div>{}",
)
_WRAPPER_TEMPLATES = (
    "{}",
    "{}",
    "{}",
    "<div>{}</div>",
    "<div>{}</div>",
    "<form>{}</form>",
    "<table><tr><td>{}</table>",
)


def labels_from_markup(blocks: Sequence[Block]) -> list[bool] | None:
    """Return whether each block is marked up as main content, or None if no block is."""
    for role in ("article", "main", "content"):
        role_mask = BIT_BY_NAME[role] | BIT_BY_NAME[f"outer {role}"]
        labels = [
            bool(block.path & role_mask) and not _is_boilerplate(block.path)
            for block in blocks
        ]
        if any(labels):
            return labels
    return None


def strip_semantic_tags(blocks: Sequence[Block], rng: random.Random) -> list[Block]:
    """Return the blocks with content roles, and randomly the menu role, replaced by a plain ``div``."""
    strip_mask = CONTENT_MASK | rng.choice([0, BIT_BY_NAME["menu"]])

    def strip_roles(path: int) -> int:
        roles = (path | path >> len(ROLES)) & ROLE_MASK
        tags = path >> 2 * len(ROLES) << 2 * len(ROLES)
        return (
            tags
            | roles & ~strip_mask
            | (BIT_BY_NAME["division"] if roles & strip_mask else 0)
        )

    return [block._replace(path=strip_roles(block.path)) for block in blocks]


def generate_synthetic_page(words: Sequence[str], rng: random.Random) -> str:
    """Generate an HTML page with a random layout, text sampled from ``words``, and marked-up main content."""

    def random_text(max_words: int, link_prob: float) -> str:
        text = html.escape(
            " ".join(rng.choices(words, k=round(max_words ** rng.random())))
        ) + rng.choice(["", "."])
        return f"<a>{text}</a>" if rng.random() < link_prob else text

    def random_element(max_words: int, link_prob: float) -> str:
        return rng.choices(_TEXT_ELEMENTS, _TEXT_ELEMENT_WEIGHTS)[0].format(
            random_text(max_words, link_prob)
        )

    def random_boilerplate(role: str) -> str:
        tags, class_names = (names.split() for names in ROLES[role])
        if role == "menu":
            inner = "".join(
                f"<li>{random_text(3, 0.95)}" for _ in range(rng.randint(1, 5))
            )
        else:
            inner = "".join(random_element(120, 0.2) for _ in range(rng.randint(1, 2)))
            inner = rng.choice(
                [
                    inner,
                    inner,
                    random_text(60, 0.2),
                    rng.choice(_LAYOUT_TEMPLATES).format("", inner, ""),
                ]
            )
        if tags and rng.random() < 0.6:
            return "<{0}>{1}</{0}>".format(rng.choice(tags), inner)
        return f"<div class={rng.choice(class_names)}>{inner}</div>"

    def random_unmarked_boilerplate() -> str:
        phrase_html = rng.choice(_TEXT_ELEMENTS[:3]).format(
            rng.choice(_BOILERPLATE_PHRASES)
        )
        return rng.choice(["<div>{}</div>", "{}"]).format(
            rng.choice([random_element(40, 0.5), phrase_html])
        )

    def random_sections(max_sections: int) -> str:
        roles = rng.choices(
            [*_BOILERPLATE_ROLES, "menu", None, None], k=rng.randint(0, max_sections)
        )
        return "".join(
            random_boilerplate(role) if role else random_unmarked_boilerplate()
            for role in roles
        )

    title = rng.choice(
        ["<h1>{}</h1>"] * 3 + ["<header><h1>{}</h1></header>", "{}", ""]
    ).format(random_text(15, 0.1))
    body = (
        (
            random_boilerplate(rng.choice(_BOILERPLATE_ROLES))
            if rng.random() < 0.15
            else random_element(200, 0.03)
        )
        for _ in range(round(16 ** rng.random()))
    )
    main_column = rng.choice(_LAYOUT_TEMPLATES).format(
        random_sections(1), title + "".join(body), random_sections(2)
    )
    return rng.choice(_WRAPPER_TEMPLATES).format(
        random_sections(3) + main_column + random_sections(3)
    )


def _is_boilerplate(path: int) -> bool:
    """Return whether the path has a boilerplate role. A title in the article's own header counts as content."""
    is_title = path & BIT_BY_NAME["title"] and path & (
        BIT_BY_NAME["article"] | BIT_BY_NAME["main"]
    )
    return bool(
        path & _CONTENT_EXCLUSION_MASK & ~(BIT_BY_NAME["header"] if is_title else 0)
    )
