"""Synthetic pages with known article text, used as seed training data for the main-text extractor.

Crawled pages can only be labelled if they have semantic markup. These templates add coverage for pages built
from tables and ``div`` elements, with or without descriptive names, and for boilerplate inside articles.
"""

import random
import re
from collections.abc import Iterator

# Names in braces are placeholders in all templates below. Only {kept_*} placeholders produce article text.
PAGE_TEMPLATES = (
    "<body>{top}{article}{bottom}</body>",
    "<body>{top}<main>{article}{clutter}</main>{side}{bottom}</body>",
    "<body>{top}<div class='wrap'>{side}{article}</div>{clutter}{bottom}</body>",
    "<body>{top}<div id='content'>{article}{side}{clutter}</div>{bottom}</body>",
    "<body><form id='page'>{top}<article>{body}</article>{bottom}</form></body>",
    "<body>{top}<table><tr><td>{links}<td>{body}</table>{bottom}</body>",
    "<body><div class='a'>{links}</div>{plain_box}{plain_article}{plain_comments}<div class='z'>{text}</div></body>",
    "<body>{plain_box}<div class='w'>{plain_article}<div class='s'>{filling}</div></div>{plain_comments}</body>",
)
PART_TEMPLATES = {
    "article": (
        "<article>{body}</article>",
        "<article>{body}{clutter}{passages}{clutter}</article>",
        "<article><header><h1>{kept_line}</h1>{extras}</header><div>{passages}</div>{clutter}{footer}</article>",
        "<article><h1>{kept_line}</h1><section>{passages}</section>{clutter}<section>{passages}</section></article>",
        "<div role='main'>{body}{clutter}</div>",
        "<main>{body}{clutter}{passages}</main>",
        "<div class='post'><h2>{kept_line}</h2>{extras}<div class='entry-content'>{passages}{clutter}</div></div>",
        "<div id='story'><div>{kept_text}</div><div>{kept_line}</div>{clutter}<div>{kept_text}</div></div>",
        "<div class='c'>{body}{clutter}{passages}</div>",
        "<section>{body}</section>",
        "<div>{kept_text}</div>",
        "{body}",
    ),
    "plain_article": (
        "{article}",
        "<div class='c'>{body}{passages}</div>",
        "<div class='c'><h1>{kept_line}</h1><div>{kept_text}</div><div>{kept_text}</div><div>{kept_text}</div></div>",
        "<div class='c'><h1>{kept_line}</h1><div>{passages}</div>{clutter}<div>{passages}</div></div>",
    ),
    "plain_box": (
        "",
        "<div class='b'>{line}</div>",
        "<div class='b'><p>{line} {link}</p></div>",
        "<h1>{link}</h1>",
    ),
    "plain_comments": (
        "",
        "<div class='d'><h3>{line}</h3>{plain_comment}{plain_comment}</div>",
    ),
    "plain_comment": (
        "<div class='e'>{link}<p>{text}</p></div>",
        "<div class='e'><b>{line}</b><p>{text}</p></div>",
    ),
    "body": (
        "<h1>{kept_line}</h1>{passages}",
        "<h1>{kept_line}</h1>{passages}{passages}",
        "{passages}",
    ),
    "passages": (
        "<p>{kept_text}</p>",
        "{passage}<p>{kept_text}</p>",
        "<p>{kept_text}</p>{passage}{passage}{passage}",
    ),
    "passage": (
        "<p>{kept_text}</p>",
        "<p>{kept_text}</p><p>{kept_line}</p>",
        "<h2>{kept_line}</h2><p>{kept_text}</p>",
        "<h3>{kept_line}</h3><p>{kept_text}</p>",
        "<ul><li>{kept_line}<li>{kept_text}</ul>",
        "<ol><li>{kept_text}<li>{kept_line}</ol>",
        "<blockquote>{kept_text}</blockquote>",
        "<pre>{kept_line}</pre>",
        "<figure><img src='a.png'><figcaption>{kept_line}</figcaption></figure>",
        "<table><tr><th>{kept_line}<tr><td>{kept_line}</table>",
    ),
    "top": (
        "",
        "{menu}",
        "{header}{menu}",
        "{notice}{header}",
        "{header}{menu}{advert}",
        "{menu}{advert}",
    ),
    "bottom": (
        "",
        "{footer}",
        "{footer}{notice}",
        "{comments}{footer}",
        "{form}{footer}",
        "{menu}{footer}",
    ),
    "clutter": (
        "",
        "{advert}",
        "{notice}",
        "{form}",
        "{comments}",
        "{side}",
        "{extras}",
        "{menu}",
    ),
    "links": (
        "<ul><li>{link}<li>{link}<li>{link}</ul>",
        "{link} | {link} | {link}",
        "<p>{link}</p><p>{link}</p>",
    ),
    "link": ("<a href='/'>{line}</a>",),
    "filling": (
        "{line}",
        "{text}",
        "<p>{text}</p>",
        "<h3>{line}</h3><p>{text}</p><p>{text}</p>",
        "<h2>{line}</h2>{links}",
    ),
    "header": (
        "<header><h1>{line}</h1>{filling}</header>",
        "<header>{menu}</header>",
        "<div id='masthead'>{filling}</div>",
    ),
    "menu": (
        "<nav>{links}</nav>",
        "<nav>{filling}</nav>",
        "<div class='menu'>{links}</div>",
        "<div>{links}</div>",
    ),
    "side": (
        "<aside>{filling}</aside>",
        "<div class='sidebar'>{filling}</div>",
        "<div><h4>{line}</h4>{links}</div>",
    ),
    "advert": ("<div class='ad'>{filling}</div>", "<p class='sponsored'>{text}</p>"),
    "notice": (
        "<div class='cookie-notice'>{filling}<button>{line}</button></div>",
        "<p class='notice'>{text}</p>",
        "<div>{line} cookies. {link}</div>",
    ),
    "form": (
        "<form>{filling}<label>{line}</label><button>{line}</button></form>",
        "<div id='signup'>{filling}</div>",
    ),
    "extras": (
        "<p class='byline'>{line}</p>",
        "<div class='share'>{links}</div>",
        "<div class='author'>{filling}</div>",
    ),
    "comments": (
        "<section id='comments'><h2>{line}</h2><article><p>{text}</p></article><article>{filling}</article></section>",
        "<div class='comments'><div class='comment'><b>{line}</b><div class='content'>{filling}</div></div></div>",
        "<div class='comment'>{filling}</div><div class='comment'>{filling}</div>",
        "<ol class='replies'><li><p>{text}</p><li>{text}</ol>",
    ),
    "footer": (
        "<footer>{filling}</footer>",
        "<div id='footer'>{filling}</div>",
        "<div>© {line}</div>",
    ),
}

# The extractor uses text length, links and punctuation as features, so the choice of words does not matter.
FILLER_WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor".split()


def generate_synthetic_pages(n_pages: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield the HTML and main text of pages assembled from randomly chosen templates."""
    rng = random.Random(seed)
    for _ in range(n_pages):
        article_blocks: list[str] = []
        html = _render_template(rng.choice(PAGE_TEMPLATES), rng, article_blocks)
        yield html, "\n\n".join(article_blocks)


def _render_template(
    template: str, rng: random.Random, article_blocks: list[str]
) -> str:
    def render_placeholder(match: re.Match) -> str:
        name = match[1]
        if name in PART_TEMPLATES:
            return _render_template(
                rng.choice(PART_TEMPLATES[name]), rng, article_blocks
            )
        is_text = name.endswith("text")
        words = rng.choices(
            FILLER_WORDS, k=rng.randint(4, 70) if is_text else rng.randint(0, 7)
        )
        words.append(
            f"n{rng.getrandbits(32)}"
            + ("." if rng.random() < (0.85 if is_text else 0.25) else "")
        )
        if name.startswith("kept"):
            article_blocks.append(" ".join(words))
        if is_text and rng.random() < 0.2:
            words[:4] = [f"<a href='/'>{' '.join(words[:4])}</a>"]
        return " ".join(words)

    return re.sub(r"\{(\w+)\}", render_placeholder, template)
