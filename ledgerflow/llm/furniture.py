"""Heuristics that classify an element as article or boilerplate by its tag, classes, id and role."""

from __future__ import annotations

import re

HIDDEN = "[hidden]"

# Boilerplate elements, and elements whose text is only fallback content for media or graphics.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav search select".split()
)
_NON_TEXT_TAGS = frozenset("audio canvas datalist object video".split())

# Keywords in class names, ids, roles and custom tags that mark adverts and other boilerplate.
_ADVERT_WORDS = frozenset(
    """ad ads adsbygoogle adsense advert advertisement advertising adverts promo sponsor
    sponsored""".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """alert alertdialog aside banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright dialog disclaimer discussion disqus foot footer form gdpr
    login masthead menu modal nav navigation newsletter notice pager pagination popup recommended
    related replies reply respond search share sharing side sidebar signup social subscribe toolbar
    topbar widget""".split()
)
_ARTICLE_WORDS = frozenset("article content entry main post story".split())

# Layout prefixes and suffixes that are often concatenated with a keyword, as in "pagefooter".
_COMPOUND_AFFIX_PATTERN = re.compile(
    r"^(?:bottom|left|main|page|reader|right|site|sub|top|user)(?=..)"
    r"|(?<=..)(?:area|bar|block|box|container|links|list|section|slot|unit|wrap|wrapper)$"
)

# Generated names such as "c3ad7f", which contain keywords only by chance.
_GENERATED_NAME_PATTERN = re.compile(r"[0-9][a-z]")

# Classes that describe a page's topic or state, as in "tag-cookies" or "has-sidebar".
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:category|format|has|is|no|status|tag|with|without)[-_].*|.*[-_](?:closed|enabled)"
    r"|comments[-_]open"
)


def is_modifier_class(class_name: str) -> bool:
    """Return whether a class describes an element's topic or state rather than its purpose."""
    return bool(_MODIFIER_CLASS_PATTERN.fullmatch(class_name))


def tokenize_element_names(tag: str, names: str) -> set[str]:
    """Return the lowercase words in an element's tag and names, plus their affix-stripped forms."""
    if not names and "-" not in tag:
        return {tag}
    filtered_names = " ".join(
        token
        for token in re.split("[-_ ]", f"{tag} {names}")
        if not _GENERATED_NAME_PATTERN.search(token)
    )
    words = {
        token.lower()
        for token in re.findall(r"\[hidden]|[A-Z]?[a-z]+|[A-Z]+", filtered_names)
    }
    return words | {_COMPOUND_AFFIX_PATTERN.sub("", word) for word in words}


def has_boilerplate_words(words: set[str]) -> bool:
    """Return whether an element's words mark it as hidden or as boilerplate."""
    return HIDDEN in words or not words.isdisjoint(_BOILERPLATE_WORDS)


def has_article_words(words: set[str]) -> bool:
    """Return whether an element's words suggest that it contains the article."""
    return not words.isdisjoint(_ARTICLE_WORDS)


def is_inline_boilerplate(tag: str, names: str, in_sentence: bool) -> bool:
    """Return whether an inline element, such as a span, is boilerplate.

    Within a sentence only adverts, hidden text and non-text elements count, because a "comment"
    class there may be syntax-highlighted code.
    """
    words = tokenize_element_names(tag, names)
    if tag in _NON_TEXT_TAGS or HIDDEN in words or not words.isdisjoint(_ADVERT_WORDS):
        return True
    return not in_sentence and (
        has_boilerplate_words(words) or {"site", "header"} <= words
    )
