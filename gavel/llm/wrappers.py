"""Page templates as regular expressions without unions, inferred by aligning pages.

A page is a stream of tags and texts. Neighbouring blocks that repeat collapse into
one repeated group. Two streams of one site are then aligned: texts that differ become
slots, and parts that only one side has become optional. The result is a stream of
the same kind, so wrappers can be aligned with pages or with each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from difflib import SequenceMatcher
from html import unescape

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(script|style|noscript|template|textarea|select|iframe|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|([^<]+|<)",
    re.S | re.I,
)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
#: Elements that hold parts of a page; the names of the open ones are a text's path.
_CONTAINERS = set(
    "html head body header footer nav aside main article section div form table ul ol dl menu "
    "figure fieldset dialog button".split()
)
_INLINE = set(
    "a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strike strong sub "
    "sup time tt u var wbr img".split()
)
#: Elements and name parts of what surrounds an article.
_ASIDE_TAGS = {"head", "nav", "footer", "aside", "form", "menu", "dialog", "button", "fieldset"}
_ASIDE_NAMES = set(
    "ad ads advert adverts advertisement sponsored promo banner sidebar menu nav navigation navbar "
    "navigation header footer cookie cookies consent notice alert popup modal newsletter subscribe "
    "signup share social related recommended breadcrumb breadcrumbs comment comments respond "
    "disqus replies complementary contentinfo search".split()
)
_LONGEST_GROUP = 12


@dataclass
class Part:
    """One tag or text of a wrapper. ``text`` is None where pages differ."""

    key: str
    path: str = ""
    text: str | None = None
    size: int = 0
    optional: bool = False
    repeated: bool = False

    def join(self, other: "Part") -> None:
        self.text = self.text if self.text == other.text else None
        self.size += other.size
        self.optional |= other.optional
        self.repeated |= other.repeated


def _element(tag: str, attributes: str) -> str:
    """Name of an element for paths; a leading ``-`` marks what surrounds articles."""
    names = re.split(r"[^a-z0-9]+", " ".join(_NAMED.findall(attributes)).lower()) if attributes else []
    names = [n for n in names if n]
    named = tag not in ("html", "body", "article", "main") and not _ASIDE_NAMES.isdisjoint(names)
    return f"{'-' if named or tag in _ASIDE_TAGS else ''}{'.'.join([tag, *names[:3]])}"


def read_page(html: str) -> Iterator[tuple[str, str, str]]:
    """(kind, path, value) of each token: a ``tag`` that ends a text block, or a ``text``."""
    open_tags: list[tuple[str, str]] = []
    path = ""
    for found in _TOKEN.finditer(html):
        raw, closing, tag, attributes, text = found.groups()
        if text is not None:
            yield "text", path, text
        elif tag is not None:
            tag = tag.lower()
            if tag in _INLINE:
                continue
            if tag in _CONTAINERS:
                if not closing:
                    if tag == "body":
                        open_tags = [o for o in open_tags if o[0] != "head"]
                    element = _element(tag, attributes)
                    if tag == "header" and not re.search(r"/-?(article|main)\b", path):
                        element = "-" + element.lstrip("-")
                    open_tags.append((tag, element))
                elif any(o[0] == tag for o in open_tags):
                    while open_tags.pop()[0] != tag:
                        pass
                path = "".join(f"/{element}" for _, element in open_tags)
            yield "tag", path, f"<{closing}{tag}>"


def _collapse(parts: Iterable[Part]) -> list[Part]:
    """Fold each block that repeats the block before it into that one."""
    out: list[Part] = []
    for part in parts:
        out.append(part)
        for n in range(1, min(_LONGEST_GROUP, len(out) // 2) + 1):
            if out[-1].key == out[-1 - n].key and all(
                a.key == b.key for a, b in zip(out[-n:], out[-2 * n : -n])
            ):
                for kept, again in zip(out[-2 * n : -n], out[-n:]):
                    kept.join(again)
                    kept.repeated = True
                del out[-n:]
                break
    return out


def page_wrapper(html: str) -> list[Part]:
    """The wrapper that fits one page."""
    parts = []
    for kind, path, value in read_page(html):
        if kind == "tag":
            parts.append(Part(value))
        elif value.strip():
            if parts and parts[-1].path and parts[-1].path == path:
                parts[-1].size += len(value)
                parts[-1].text += value
            else:
                parts.append(Part(f"#{path}", path or "/", value, len(value)))
    return _collapse(parts)


def align(a: list[Part], b: list[Part]) -> list[Part]:
    """The wrapper that fits whatever either one fits."""
    keys_a, keys_b = [p.key for p in a], [p.key for p in b]
    if keys_a == keys_b:
        for one, other in zip(a, b):
            one.join(other)
        return a
    out = []
    for what, a0, a1, b0, b1 in SequenceMatcher(None, keys_a, keys_b, autojunk=False).get_opcodes():
        if what == "equal":
            for one, other in zip(a[a0:a1], b[b0:b1]):
                one.join(other)
            out += a[a0:a1]
        else:
            for part in [*a[a0:a1], *b[b0:b1]]:
                part.optional = True
                out.append(part)
    return _collapse(out)


def to_rows(wrapper: list[Part]) -> list[dict]:
    return [asdict(p) for p in wrapper]


def main_region(wrapper: list[Part]) -> str:
    """Path of the element that holds the article, judged over all aligned pages.

    An article or main element is taken as such. Otherwise it is the innermost
    element with most of the text, not counting what surrounds articles and texts
    that are the same on every page.
    """
    weights: dict[str, int] = {}
    for part in wrapper:
        if part.path and "/-" not in part.path:
            steps = part.path.rstrip("/").split("/")
            for n in range(1, len(steps) + 1):
                at = "/".join(steps[:n])
                weights[at] = weights.get(at, 0) + (part.size if part.text is None else 1)
    named = [p for p in weights if re.fullmatch(r"(article|main)(\..*)?", p.rsplit("/", 1)[-1])]
    if named:
        return max(named, key=lambda p: (weights[p], -len(p)))
    most = [p for p in weights if 2 * weights[p] > weights.get("", 0)]
    return max(most, key=len, default="")


def text_in(html: str, region: str) -> str:
    """The text of a region without what surrounds articles, its blocks joined by blanks."""
    blocks, now = [], []
    for kind, path, value in read_page(html):
        if kind == "tag":
            blocks.append("".join(now))
            now = []
        elif "/-" not in path and (path == region or path.startswith(f"{region}/")):
            now.append(value)
    return " ".join(" ".join([*map(unescape, blocks), unescape("".join(now))]).split())
