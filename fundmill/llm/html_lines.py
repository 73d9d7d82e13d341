"""Parse an HTML page into text lines and classify each line by its markup.

Real pages leave tags unclosed and embed markup in scripts, so the parser accepts any input. A line is
classified as boilerplate only when the markup is unambiguous, and text length resolves conflicting markup.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from enum import IntEnum
from html import unescape
from typing import NamedTuple


class Zone(IntEnum):
    """The page region of a line, ordered from definite boilerplate (``CHROME``) to definite article text."""

    CHROME = 0
    PLAIN = 1
    CONTENT = 2
    MAIN = 3
    ARTICLE = 4


class Line(NamedTuple):
    """The text of one block. ``prose`` is true if it has a prose tag and no class suggests it is boilerplate."""

    text: str
    zone: Zone
    prose: bool
    mostly_links: bool


# Element categories, using tag names from the HTML standard.
_UNRENDERED_TAGS = "script style title textarea noscript template iframe svg".split()
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PROSE_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd th td caption figcaption".split()
)
_BOILERPLATE_TAGS = set("nav header footer aside menu dialog button select".split())
_CONTAINER_TAGS = set(
    "address article body center details div dl fieldset figure hgroup main ol section summary ul".split()
)
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _BOILERPLATE_TAGS
    | _CONTAINER_TAGS
    | {"br", "form", "hr", "table", "tr"}
)
_SIBLING_CLOSED_TAGS = set("li dt dd th td".split())

# Words in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies share sidebar social sponsor sponsored subscribe toolbar widget""".split()
)

# Subsets of the above: layout words also appear on whole-page wrappers, and advert words need no further evidence.
_LAYOUT_WORDS = set(
    "banner footer header menu nav navbar navigation sidebar toolbar widget".split()
)
_ADVERT_WORDS = set("ad ads advert advertisement adverts promo sponsored".split())

# Words that only describe an element's position or form. Any other word may change a label's meaning.
_NEUTRAL_WORDS = set(
    """area article articles bar block body bottom box button buttons container content form global icons inner item
    items layout left link links list main media mobile page panel post posts primary reader right secondary section
    side signup site stories text thread tools top user wrap wrapper""".split()
)

# Weight multiplier for text marked as content, and for text outside all forms and layout containers.
_MARKED_TEXT_WEIGHT = 4
_MIN_UNMARKED_ARTICLE_CHARS = 200

# Full class names and ids commonly used for article containers.
_CONTENT_LABEL = re.compile(
    r"(?<!\S)(?:article|content|entry|main|post|story)(?:[-_]?(?:body|content|text))?(?!\S)"
)

_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <({"|".join(_UNRENDERED_TAGS)})(?=[\s>]) (?:[^>]*+(?<=/)> | .*?(?:</\1\s*>|\Z))
    | <(/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
    | <[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Modifier classes such as has-sidebar or tag-social describe the page rather than identify a region of it.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|no|with|is|tag|category)[-_]\S*")


class _Element(NamedTuple):
    """An open element. ``shell`` is the id of its innermost form or layout container, which may be just a wrapper."""

    tag: str
    zone: Zone = Zone.PLAIN
    block: int = 0
    shell: int = 0
    link: bool = False
    in_doubt: bool = False


def _find_boilerplate_words(
    tag: str, attributes: dict[str, str]
) -> tuple[set[str], bool]:
    """Return the definite boilerplate words in an element's class, role and id, and whether any class is ambiguous."""
    classes = _MODIFIER_CLASS.sub(
        "", f"{attributes.get('class', '')} {attributes.get('role', '')}"
    ).split()
    # Ignore the id of a heading or paragraph, since it is an anchor generated from the element's own text.
    element_id = "" if tag in _PROSE_TAGS else attributes.get("id", "")
    definite_words, is_ambiguous = set(), False
    for is_class, label in [*((True, name) for name in classes), (False, element_id)]:
        words = set(re.findall("[a-z]+", label))
        if words - _BOILERPLATE_WORDS <= _NEUTRAL_WORDS or (
            is_class and words & _ADVERT_WORDS
        ):
            definite_words |= words & _BOILERPLATE_WORDS
        elif is_class and words & _BOILERPLATE_WORDS:
            is_ambiguous = True
    return definite_words, is_ambiguous


def _classify_zone(tag: str, attributes: dict[str, str], parent_zone: Zone) -> Zone:
    if tag == "article" or attributes.get("itemprop") == "articlebody":
        return Zone.ARTICLE
    labels = f"{attributes.get('class', '')} {attributes.get('id', '')}"
    return (
        Zone.CONTENT
        if parent_zone is Zone.PLAIN
        and tag not in _PROSE_TAGS
        and _CONTENT_LABEL.search(labels)
        else parent_zone
    )


class _LineParser:
    def __init__(self) -> None:
        # Entries are (line, container id, whether the line is inside the page's main element).
        self.lines: list[tuple[Line, int, bool]] = []
        self.outer_shells, self.marks_article = [0], False
        self._stack = [_Element("")]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._zone = Zone.CHROME
        self._linked = 0
        self._main_depth = 0

    def text(self, raw: str) -> None:
        current = self._stack[-1]
        # Exclude inline boilerplate, such as an advert within a paragraph, from the line.
        if current.zone >= self._stack[current.block].zone:
            self._pieces.append(unescape(raw))
            self._zone = max(self._zone, current.zone)
            self._linked += current.link * len(self._pieces[-1].strip())

    def end_line(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                block = self._stack[self._stack[-1].block]
                mostly_links = block.tag != "p" and 3 * self._linked > 2 * len(text)
                line = Line(
                    text,
                    self._zone,
                    block.tag in _PROSE_TAGS and not block.in_doubt,
                    mostly_links,
                )
                self.lines.append((line, block.shell, self._main_depth > 0))
            self._pieces, self._zone, self._linked = [], Zone.CHROME, 0

    def open(self, tag: str, attribute_text: str) -> None:
        if is_block := tag in _BLOCK_TAGS:
            self.end_line()
        if tag in _VOID_TAGS or attribute_text.endswith(('"/', "'/", " /")):
            return
        if is_block and self._depths["p"]:
            self.close("p")
        if (
            tag in _SIBLING_CLOSED_TAGS
            and self._stack[self._stack[-1].block].tag == tag
        ):
            self.close(tag)
        attribute_pairs = (
            ()
            if tag in ("html", "body")
            else _ATTRIBUTE.findall(attribute_text.lower())
        )
        self._stack.append(
            self._element(
                tag,
                {name: value.strip("\"'") for name, value in attribute_pairs},
                is_block,
            )
        )
        self._depths[tag].append(len(self._stack) - 1)

    def _element(
        self, tag: str, attributes: dict[str, str], is_block: bool
    ) -> _Element:
        parent, depth = self._stack[-1], len(self._stack)
        # Inside code blocks, a class such as "comment" is a syntax highlighting token type.
        check_labels = attributes and not (self._depths["pre"] or self._depths["code"])
        words, is_ambiguous = (
            _find_boilerplate_words(tag, attributes) if check_labels else (set(), False)
        )
        # A header inside an article contains its title, so it is not boilerplate.
        exempt = {"header"} if parent.zone >= Zone.MAIN else set()
        zone = _classify_zone(tag, attributes, parent.zone)
        container_id = parent.shell
        words = words - exempt
        if "hidden" in attributes or "display:none" in attributes.get(
            "style", ""
        ).replace(" ", ""):
            zone = Zone.CHROME
        elif "main" in (tag, attributes.get("role")):
            zone, container_id, self._main_depth = (
                max(zone, Zone.MAIN),
                0,
                self._main_depth or depth,
            )
        elif (
            parent.zone is Zone.CHROME
            or tag in _BOILERPLATE_TAGS - exempt
            or words - (_LAYOUT_WORDS if is_block else set())
        ):
            zone = Zone.CHROME
        elif words or tag == "form":
            container_id = len(self.outer_shells)
            self.outer_shells.append(parent.shell)
        self.marks_article |= zone >= Zone.MAIN
        block_depth = depth if is_block else parent.block
        in_link = parent.link or tag == "a"
        return _Element(
            tag,
            zone,
            block_depth,
            container_id,
            in_link,
            zone is parent.zone and (is_ambiguous or parent.in_doubt),
        )

    def close(self, tag: str) -> None:
        if is_block := tag in _BLOCK_TAGS:
            self.end_line()
        depths = self._depths[tag]
        # An unmatched inline end tag must not close the enclosing block.
        if depths and (is_block or depths[-1] > self._stack[-1].block):
            for _ in range(len(self._stack) - depths[-1]):
                self._depths[self._stack.pop().tag].pop()
            if self._main_depth >= len(self._stack):
                self._main_depth = 0


def _find_article_wrappers(parser: _LineParser) -> set[int]:
    """Return the ids of the containers that enclose the article, assumed to be where most of the text is.

    Text marked as content and text outside any container get a higher weight.
    """
    weights, candidates = Counter(), set()
    for line, container_id, _ in parser.lines:
        if line.zone is not Zone.CHROME and not line.mostly_links:
            weights[container_id] += len(line.text) * _MARKED_TEXT_WEIGHT ** (
                (line.zone > Zone.PLAIN) + (container_id == 0)
            )
            candidates |= {container_id} if line.zone > Zone.PLAIN else set()
    if not candidates and not parser.marks_article:
        candidates = {
            container_id
            for container_id in weights
            if container_id == 0 or weights[container_id] >= _MIN_UNMARKED_ARTICLE_CHARS
        }
    container_id, wrappers = max(sorted(candidates), key=weights.get, default=0), {0}
    while container_id:
        wrappers.add(container_id)
        container_id = parser.outer_shells[container_id]
    return wrappers


def extract_text_lines(html: str) -> list[Line]:
    """Return a page's non-empty blocks in order, with character references decoded and whitespace collapsed.

    Forms and layout containers such as sidebars are boilerplate unless they wrap the article. If the main
    element has more text than the articles outside it, those articles are treated as teasers and count as unmarked.
    """
    parser = _read(html)
    wrappers = _find_article_wrappers(parser)
    classified, marked_chars = [], Counter()
    for line, container_id, in_main in parser.lines:
        line = line if container_id in wrappers else line._replace(zone=Zone.CHROME)
        classified.append((line, in_main))
        marked_chars[in_main] += len(line.text) * (line.zone >= Zone.MAIN)
    if marked_chars[True] <= marked_chars[False]:
        return [line for line, _ in classified]
    return [
        line if in_main else line._replace(zone=min(line.zone, Zone.PLAIN))
        for line, in_main in classified
    ]


def find_article_zone(lines: Sequence[Line]) -> Zone:
    """Return the minimum zone for article lines: the innermost zone not outweighed by the surrounding text.

    A content class needs at least as much text as the unmarked lines, and an article at least as much as the rest
    of the main element. The main and article elements are overridden only by several times as much prose outside them.
    """
    text_chars, prose_chars = Counter(), Counter()
    for line in lines:
        if line.zone is Zone.ARTICLE or not line.mostly_links:
            text_chars[line.zone] += len(line.text)
            prose_chars[line.zone] += len(line.text) * line.prose
    if (
        _MARKED_TEXT_WEIGHT * (text_chars[Zone.ARTICLE] + text_chars[Zone.MAIN])
        > prose_chars[Zone.CONTENT] + prose_chars[Zone.PLAIN]
    ):
        return (
            Zone.ARTICLE
            if text_chars[Zone.ARTICLE] >= text_chars[Zone.MAIN]
            else Zone.MAIN
        )
    return (
        Zone.CONTENT
        if text_chars[Zone.CONTENT] >= max(text_chars[Zone.PLAIN], 1)
        else Zone.PLAIN
    )


def flag_article_lines(lines: Sequence[Line]) -> list[bool]:
    """Return whether each line belongs to the article according to markup. Unmarked link lists count as menus."""
    min_zone = find_article_zone(lines)
    return [
        line.zone >= min_zone and not (line.mostly_links and line.zone is Zone.PLAIN)
        for line in lines
    ]


def _read(html: str) -> _LineParser:
    parser, position = _LineParser(), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            parser.text(html[position : markup.start()])
        position = markup.end()
        _, closing, tag, attribute_text = markup.groups()
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attribute_text)
    parser.text(html[position:])
    parser.end_line()
    return parser
