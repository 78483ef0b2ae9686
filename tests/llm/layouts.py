"""Generate synthetic HTML pages with random layouts, along with their expected article text."""

import random

from tests.llm.texts import generate_text

# Templates for a page section: a semantic tag, a div with a class name, or a plain div.
MARKUP_STYLES = {
    "semantic": "<{tag}>{inner}</{tag}>",
    "named": "<div class={name}>{inner}</div>",
    "bare": "<div>{inner}</div>",
}


def generate_random_page(seed: int, style: str) -> tuple[str, str]:
    """Return ``(html, article_text)``, with menus, notices, ads, a sidebar and comments in and around the article."""
    rng = random.Random(seed)

    def random_text(min_words: int, max_words: int) -> str:
        return generate_text(rng.randrange(10**9), rng.randint(min_words, max_words))

    def render_section(
        tag: str, class_name: str, inner_html: str, probability: float = 1.0
    ) -> str:
        return (
            MARKUP_STYLES[style].format(tag=tag, name=class_name, inner=inner_html)
            if rng.random() < probability
            else ""
        )

    def render_links() -> str:
        return (
            "<ul>"
            + "".join(f"<li><a href=/x>{random_text(1, 5)}</a>" for _ in range(5))
            + "</ul>"
        )

    title = random_text(3, 9)
    paragraphs = [random_text(5, 90) for _ in range(rng.choice([1, 2, 3, 5, 8, 14]))]
    body = "".join(
        f"<p>{text}</p>" + render_section("aside", "ad", random_text(4, 10), 0.07)
        for text in paragraphs
    )
    comments = "".join(
        f"<div><b>{random_text(1, 2)}</b><p>{random_text(5, 70)}</div>"
        for _ in range(rng.randint(1, 8))
    )
    columns = [
        render_section(
            "article",
            "post",
            f"<h1>{title}</h1>{body}{render_section('nav', 'related', render_links(), 0.3)}",
        )
        + render_section(
            "aside", "comments", f"<h3>{random_text(1, 2)}</h3>{comments}", 0.7
        ),
        render_section(
            "aside",
            "sidebar",
            f"<h3>{random_text(1, 2)}</h3>{render_links()}<p>{random_text(15, 50)}</p>",
        ),
    ]
    rng.shuffle(columns)
    notice = render_section(
        "dialog",
        "cookie-notice",
        f"<p>{random_text(15, 35)}</p><button>OK</button>",
        0.6,
    )
    header = render_section(
        "header", "masthead", f"<h1>{random_text(1, 2)}</h1>", 0.3
    ) + render_section("nav", "menu", render_links())
    footer = render_section(
        "footer", "footer", f"<p>{random_text(5, 25)}</p>{render_links()}"
    )
    return f"{notice}{header}<div>{''.join(columns)}</div>{footer}", " ".join(
        [title, *paragraphs]
    )
