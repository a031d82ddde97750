"""Main content extraction: select the wrapper slots that contain the article.

Selection uses per-slot statistics from all pages of a host, so a page with a short article and
long comments is handled like the rest. Tag and class names serve as hints where available.
"""

from __future__ import annotations

from collections.abc import Iterator

from ledgerflow.llm.furniture import (
    BOILERPLATE_TAGS,
    has_article_words,
    has_boilerplate_words,
    tokenize_element_names,
)
from ledgerflow.llm.wrappers import (
    GROUP,
    HEADING_TAGS,
    PROSE_TAGS,
    TEXT_TAG,
    Term,
    walk,
)

# A text counts as template text if it is identical on at least this fraction of the distinct pages
# that contain the article region, and on at least this many pages.
_TEMPLATE_SHARE = 0.5
_TEMPLATE_PAGES = 3
_MENU_LINK_SHARE = 0.6

# Tags, roles and item properties that mark the article, and the weight multiplier they receive.
_LANDMARKS = frozenset(["article", "articleBody", "main"])
_LANDMARK_BONUS = 3.0


def find_article_blocks(page: Term) -> list[int]:
    """Return the article's block indices, given a page generalised with its host's wrapper."""
    content = _remove_boilerplate(page, _expected_chars(page))
    region, headline = _find_article_region(content)
    # The region is needed first: its page count determines which constant texts count as rare.
    revised_content = _rare_texts_as_slots(
        content, _TEMPLATE_SHARE * _count_wrapper_pages(region)
    )
    if revised_content != content:
        content = revised_content
        region, headline = _find_article_region(content)
    if region is content:
        region = _remove_outer_containers(region)
    if not any(node.tag == "h1" for node in walk(region)) and headline:
        region = region._replace(children=[headline, *region.children])
    has_slots = not _is_template_text(region)
    return sorted(_select_content_blocks(region, has_slots, _find_body_end(region)))


def _flatten_children(term: Term) -> list[Term]:
    """Return a term's children, replacing each repeated group with its members."""
    expanded = (
        child.children if child.tag == GROUP else [child] for child in term.children
    )
    return [member for members in expanded for member in members]


def _remove_boilerplate(
    term: Term, page_chars: float, in_article: bool = False
) -> Term:
    """Remove terms that are absent from the page or whose tags or names indicate boilerplate."""
    content_children = []
    for child in term.children:
        if not child.blocks or child.tag in BOILERPLATE_TAGS:
            continue
        name_tokens = tokenize_element_names(child.tag, child.names)
        if (
            "header" in name_tokens
            and child.tag not in HEADING_TAGS
            and not _is_page_container(child, page_chars)
        ):
            # A header inside an article contains the headline, so keep its headings.
            content_children += [
                node
                for node in walk(child)
                if in_article and node.tag in HEADING_TAGS and node.blocks
            ]
        elif not has_boilerplate_words(name_tokens) or _is_page_container(
            child, page_chars
        ):
            child_in_article = (
                in_article or has_article_words(name_tokens) or _has_paragraphs(child)
            )
            content_children.append(
                _remove_boilerplate(child, page_chars, child_in_article)
            )
    return term._replace(children=content_children)


def _has_paragraphs(term: Term) -> bool:
    return any(child.tag == "p" for child in _flatten_children(term))


def _remove_outer_containers(page: Term) -> Term:
    """Remove the divs before and after an article that has no container of its own."""
    paragraph_indices = [
        i
        for i, child in enumerate(page.children)
        if child.tag == GROUP and _has_paragraphs(child)
    ]
    if 2 * sum(_content_weight(page.children[i]) for i in paragraph_indices) <= sum(
        map(_content_weight, page.children)
    ):
        return page

    def should_keep(index: int, child: Term) -> bool:
        is_container = child.tag == "div" and not any(
            node.tag == "h1" for node in walk(child)
        )
        return (
            paragraph_indices[0] <= index <= paragraph_indices[-1] or not is_container
        )

    return page._replace(
        children=[
            child for i, child in enumerate(page.children) if should_keep(i, child)
        ]
    )


def _expected_chars(term: Term) -> float:
    """Sum the mean lengths of a term's texts on this page, regardless of how rare the layout is."""
    if term.tag == TEXT_TAG:
        return term.chars / term.pages
    return sum(_expected_chars(child) for child in term.children if child.blocks)


def _is_page_container(term: Term, page_chars: float) -> bool:
    """Return whether a term wraps the page, such as a full-page form or a "sidebar-layout"."""
    has_most_text = 2 * _expected_chars(term) > page_chars
    return has_most_text and any(node.tag in ("h1", "main") for node in walk(term))


def _count_wrapper_pages(term: Term) -> int:
    """Count the wrapper's pages that contain a term, excluding the count added by this page."""
    return term.pages - bool(term.blocks)


def _rare_texts_as_slots(term: Term, min_pages: float) -> Term:
    """Convert texts that occur on fewer than ``min_pages`` pages into variable slots."""
    if term.tag == TEXT_TAG:
        return (
            term
            if _count_wrapper_pages(term) >= min_pages
            else term._replace(literal=None)
        )
    return term._replace(
        children=[_rare_texts_as_slots(child, min_pages) for child in term.children]
    )


def _is_template_text(term: Term) -> bool:
    text_nodes = (node for node in walk(term) if node.tag == TEXT_TAG)
    return all(
        node.literal is not None and _count_wrapper_pages(node) >= _TEMPLATE_PAGES
        for node in text_nodes
    )


def _is_repeated_record(term: Term) -> bool:
    """Return whether a term is a record that repeats within a page, such as a comment or teaser."""
    if term.tag not in ("article", "div") or term.uses <= term.pages:
        return False
    return sum(node.tag == TEXT_TAG for node in walk(term)) > 1


def _content_weight(term: Term) -> float:
    """Score a term by its expected number of variable, non-link characters per page."""
    if term.tag == TEXT_TAG:
        return (
            (term.chars - term.link_chars)
            / term.pages
            * (0.05 if _is_template_text(term) else 1.0)
        )
    weight = sum(map(_content_weight, term.children))
    if _is_repeated_record(term):
        return weight * term.pages / term.uses
    child_tags = {child.tag for child in _flatten_children(term)}
    is_landmark = child_tags > {"h1"} or not _LANDMARKS.isdisjoint(
        [term.tag, *term.names.split()]
    )
    return weight * _LANDMARK_BONUS if is_landmark else weight


def _find_article_region(term: Term) -> tuple[Term, Term | None]:
    """Descend while one container outweighs its siblings; return it and the last headline seen."""
    headline = None
    while term.tag != "article" and (children := _flatten_children(term)):
        weights = [_content_weight(child) for child in children]
        best_index = weights.index(max(weights))
        best_child, siblings = (
            children[best_index],
            children[:best_index] + children[best_index + 1 :],
        )
        if best_child.tag in PROSE_TAGS or 2 * weights[best_index] < sum(weights):
            break
        if best_child.tag not in ("article", "main") and any(
            _continues_in_sibling(best_child, sibling) for sibling in siblings
        ):
            break
        for preceding in (
            node for child in children[:best_index] for node in walk(child)
        ):
            if preceding.tag == "h1" and not _is_template_text(preceding):
                headline = preceding
        if not headline and best_index and children[best_index - 1].tag in HEADING_TAGS:
            headline = (
                None
                if _is_template_text(children[best_index - 1])
                else children[best_index - 1]
            )
        term = best_child
    return term, headline


def _continues_in_sibling(container: Term, sibling: Term) -> bool:
    """Return whether a container's text continues in a sibling, so the article spans both."""
    if _is_template_text(sibling) or any(
        child.tag == "h1" for child in _flatten_children(container)
    ):
        return False
    has_matching_label = sibling.label == container.label and bool(
        sibling.names or sibling.tag == "section"
    )
    return sibling.tag == "p" or (has_matching_label and _has_paragraphs(container))


def _find_body_end(region: Term) -> float:
    """Return the last block index of the highest-weight slot; later records are not article text."""
    best_slot = max(
        (node for node in walk(region) if node.tag == TEXT_TAG),
        key=_content_weight,
        default=region,
    )
    non_record_texts = list(_texts_outside_records(region))
    body = max(non_record_texts, key=_content_weight, default=best_slot)
    # If records contain nearly all the text, treat them as sections of the article.
    return (
        max(body.blocks, default=0)
        if 4 * _content_weight(body) >= _content_weight(best_slot)
        else float("inf")
    )


def _texts_outside_records(term: Term) -> Iterator[Term]:
    for child in term.children:
        if child.tag == TEXT_TAG:
            yield child
        elif not _is_repeated_record(child):
            yield from _texts_outside_records(child)


def _select_content_blocks(
    term: Term, has_slots: bool, body_end: float
) -> Iterator[int]:
    """Yield a region's block indices, skipping template text, link lists and trailing records."""
    if term.tag == TEXT_TAG:
        yield from term.blocks
    for child in _flatten_children(term):
        is_container = child.tag not in PROSE_TAGS or child.tag in ("ol", "ul")
        is_menu = is_container and child.link_chars > _MENU_LINK_SHARE * child.chars
        is_template = (
            has_slots and "h1" not in (term.tag, child.tag) and _is_template_text(child)
        )
        is_trailing = _is_repeated_record(child) and min(child.blocks) > body_end
        if child.tag == "table" and not (is_menu or is_template):
            yield from (
                block
                for node in walk(child)
                if node.tag == TEXT_TAG
                for block in node.blocks
            )
        elif not (is_menu or is_template or is_trailing):
            yield from _select_content_blocks(child, has_slots, body_end)
