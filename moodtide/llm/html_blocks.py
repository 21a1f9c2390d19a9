"""Split a web page into leaf text blocks and extract structural and text features for each block."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html label legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
# Block tags that group other blocks into a page section. Excludes lists and quotations within a section.
CONTAINER_TAGS = frozenset(
    "article aside body center dialog div footer form header main nav section td".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)

# Maps a start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Page regions, with the tags and class/id/role keywords that commonly identify them.
MAIN_REGION = "main"
REGION_KEYWORDS = {
    "comments": "comment comments commentlist reply replies respond responses discussion disqus feedback",
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion banner",
    "notice": "cookie cookies consent gdpr notice notification alert alertdialog dialog modal popup overlay disclaimer",
    "form": "form search login signin signup subscribe subscription newsletter",
    "menu": "nav navigation navbar menu menubar breadcrumb breadcrumbs crumbs pagination pager toc skip toolbar",
    "side": "aside side sidebar complementary widget widgets rail related recommended popular trending teaser",
    "extras": "share sharing social byline meta tags author",
    "footer": "footer foot contentinfo copyright colophon legal",
    "header": "header masthead topbar logo",
    MAIN_REGION: "article main content post entry story prose",
}
_REGION_BY_KEYWORD = {
    word: region for region, words in REGION_KEYWORDS.items() for word in words.split()
}

# Class names that describe a state or a topic, such as "has-sidebar", do not identify a region.
_STATE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_BOILERPLATE_PATTERN = re.compile(
    r"©|cookie|privacy policy|terms of|sign (?:in|up)|log in|subscribe|advertisement|sponsored"
)


class BlockContext(NamedTuple):
    """Structural context that text inherits from its enclosing elements.

    ``containers`` holds the ids of the three nearest containers, innermost first. ``family`` is a key shared by
    sibling containers with the same tag and class.
    """

    leaf: str = "body"
    ancestors: frozenset[str] = frozenset()
    regions: tuple[str, ...] = ()
    containers: tuple[int, ...] = (0, 0, 0)
    family: tuple = ()
    in_link: bool = False
    unseen: bool = False


class Block(NamedTuple):
    text: str
    link_share: float
    context: BlockContext


def extract_leaf_blocks(html: str | None) -> list[Block]:
    """Return the visible text blocks, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Browsers treat every "<![" as a comment, but some HTMLParser versions reject unknown marked sections.
    parser.feed((html or "").removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<!-["))
    parser.close()
    parser.end_block()
    return parser.blocks


def extract_block_features(blocks: list[Block]) -> list[list[str]]:
    """Return the active feature names for each block."""
    chars_by_container = Counter()
    chars_by_family = Counter()
    for text, link_density, context in blocks:
        if context.regions[-1:] in ((), (MAIN_REGION,)):
            chars_by_container[context.containers[0]] += len(text) * (1 - link_density)
            chars_by_family[context.family] += len(text) * (1 - link_density)
    contexts = {block.context for block in blocks}
    page = _PageSummary(
        landmarks=set().union(*map(_get_article_landmarks, contexts)),
        fullest_container=max(
            chars_by_container, key=chars_by_container.get, default=None
        ),
        fullest_family=max(chars_by_family, key=chars_by_family.get, default=None),
        headed={
            block.context.containers[0]
            for block in blocks
            if block.context.leaf == "h1" and not block.link_share
        },
    )
    features_by_context = {
        context: _structural_features(context, page) for context in contexts
    }
    return [
        features_by_context[block.context] + _text_features(block) for block in blocks
    ]


class _PageSummary(NamedTuple):
    """A page's article landmarks, its container and family with the most text, and its headline containers."""

    landmarks: set[str]
    fullest_container: int | None
    fullest_family: tuple | None
    headed: set[int]


def _get_article_landmarks(context: BlockContext) -> set[str]:
    """Return the context's article landmarks, or an empty set unless it is in the main region only."""
    return (
        {"region", *context.ancestors & {"article", "main"}}
        if context.regions == (MAIN_REGION,)
        else set()
    )


def _structural_features(context: BlockContext, page: _PageSummary) -> list[str]:
    outer_region, nearest_region = ("", "", *context.regions)[-2:]
    # Pages without landmarks rely on layout to locate the article, so their layout features get separate weights.
    prefix = "marked" if page.landmarks else "unmarked"
    headline_depth = next(
        (
            depth
            for depth, container_id in enumerate(context.containers)
            if container_id in page.headed
        ),
        None,
    )
    return [
        "bias",
        f"leaf={context.leaf}",
        f"nearest={nearest_region}",
        f"path={outer_region}>{nearest_region}",
        f"path={outer_region}>{nearest_region}>{context.leaf}",
        f"{prefix}:fullest={context.containers[0] == page.fullest_container},{context.family == page.fullest_family}",
        f"{prefix}:headline={bool(page.headed)},{headline_depth},{context.family == page.fullest_family}",
        *(f"ancestor={tag}" for tag in sorted(context.ancestors)),
        *(f"region={region}" for region in context.regions),
        *(
            f"outside={landmark}"
            for landmark in sorted(page.landmarks - _get_article_landmarks(context))
        ),
        *(f"inside={landmark}" for landmark in sorted(_get_article_landmarks(context))),
    ]


def _text_features(block: Block) -> list[str]:
    """Return text features, prefixed so that blocks with and without a known region get separate weights."""
    prefix = "named" if block.context.regions else "unnamed"
    return [
        f"{prefix}:words={min((block.text.count(' ') + 1).bit_length(), 7)}",
        f"{prefix}:links={round(3 * block.link_share)}",
        f"{prefix}:sentence={block.text[-1] in '.!?'}",
        f"{prefix}:stock={bool(_BOILERPLATE_PATTERN.search(block.text.lower()))}",
    ]


def _classify_region(tag: str, attributes: dict[str, str | None]) -> str | None:
    if tag in ("html", "body"):
        return None
    if not attributes:
        return _REGION_BY_KEYWORD.get(tag)
    names = _STATE_CLASS_PATTERN.sub(
        "", " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    )
    matched_regions = {
        _REGION_BY_KEYWORD.get(word.lower())
        for word in (tag, *_NAME_WORD_PATTERN.findall(names))
    }
    return next(
        (region for region in REGION_KEYWORDS if region in matched_regions), None
    )


class _BlockParser(HTMLParser):
    """Streaming parser that uses a stack of open elements to tolerate deep nesting and missing end tags."""

    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self.stack = [("", BlockContext())]
        self.n_open = Counter()
        self.pieces: list[tuple[str, BlockContext]] = []
        self.n_containers = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCK_TAGS:
            while (
                leaf := self.stack[-1][1].leaf
            ) == "p" or leaf in IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(leaf)
            if not self.stack[-1][1].unseen:
                self.end_block()
        if tag == "br":
            self.handle_data(" ")
        if tag not in VOID_TAGS:
            self.stack.append((tag, self._entered(tag, dict(attrs))))
            self.n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self.n_open[tag] and closed_tag != tag:
            closed_tag, context = self.stack.pop()
            self.n_open[closed_tag] -= 1
            if closed_tag in BLOCK_TAGS and not context.unseen:
                self.end_block()

    def handle_data(self, data: str) -> None:
        if not self.stack[-1][1].unseen:
            self.pieces.append((data, self.stack[-1][1]))

    def end_block(self) -> None:
        fragments, self.pieces = self.pieces, []
        if fragments and (
            text := " ".join("".join([data for data, _ in fragments]).split())
        ):
            sizes = [(len(data.strip()), context) for data, context in fragments]
            n_link_chars = sum([size for size, context in sizes if context.in_link])
            self.blocks.append(
                Block(
                    text,
                    min(n_link_chars / len(text), 1),
                    max(sizes, key=lambda item: item[0])[1],
                )
            )

    def _entered(self, tag: str, attributes: dict[str, str | None]) -> BlockContext:
        leaf, ancestors, regions, containers, family, in_link, skip_text = self.stack[
            -1
        ][1]
        if tag in BLOCK_TAGS or tag in NON_TEXT_TAGS:
            leaf, ancestors = tag, ancestors | {tag}
        if tag in CONTAINER_TAGS:
            self.n_containers += 1
            family = (containers[0], tag, attributes.get("class"))
            containers = (self.n_containers, *containers[:2])
        if region := _classify_region(tag, attributes):
            regions = (
                *(outer_region for outer_region in regions if outer_region != region),
                region,
            )
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        in_link = in_link or (tag == "a" and "href" in attributes)
        skip_text = skip_text or is_hidden or tag in NON_TEXT_TAGS
        return BlockContext(
            leaf, ancestors, regions, containers, family, in_link, skip_text
        )
