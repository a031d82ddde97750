"""Wrapper induction: union-free regular expressions over the tags and text of a site's pages.

A single page is a trivial wrapper. Two wrappers are generalised into one by aligning them and
resolving mismatches: differing text becomes a slot, and unmatched markup becomes a repeated group
if it is similar to its neighbours, or optional otherwise. There is no alternation. See Crescenzi,
Mecca and Merialdo, "RoadRunner: Towards Automatic Data Extraction from Large Web Sites" (2001).
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import add
from typing import NamedTuple

TEXT_TAG = "#text"
GROUP = "#group"

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# These tags occur in any number and order, so each run of such siblings becomes one repeated group.
PROSE_TAGS = HEADING_TAGS | {
    TEXT_TAG,
    *"address blockquote dd dl dt figure li ol p pre ul".split(),
}

# Longer sibling sequences are treated as a list, which bounds the quadratic cost of alignment.
_MAX_SIBLINGS = 40
_MAX_PERIOD = 3
_OUTLINE_DEPTH = 4
_GENERIC_TAGS = (GROUP, "div", "section", "table", "td", "tr")

PageCountCombiner = Callable[[int, int], int]


class Term(NamedTuple):
    """A wrapper tree node: an element, a text node, or a group whose ``children`` repeat.

    ``names`` holds an element's classes and similar identifiers. For a text node, ``literal`` is
    the hash of its content while that is constant; once it varies, the node becomes a slot. The
    counts cover all aligned pages. ``blocks`` holds the indices of the current page's text blocks
    that fall within the term.
    """

    tag: str
    names: str = ""
    children: Sequence[Term] = ()
    optional: bool = False
    literal: int | None = None
    pages: int = 1
    uses: int = 1
    chars: int = 0
    link_chars: int = 0
    blocks: Sequence[int] = ()

    @property
    def label(self) -> tuple[str, str]:
        return self.tag, self.names


def make_element(tag: str, names: str, children: Sequence[Term]) -> Term:
    """Build an element of a single page, collapsing runs of prose into repeated groups."""
    grouped = _group_runs(children, lambda term: term.tag in PROSE_TAGS)
    return _make_container(
        tag,
        names,
        grouped if len(grouped) <= _MAX_SIBLINGS else [_make_repeated_group(grouped)],
    )


def generalise(left: Term, right: Term, combine_pages: PageCountCombiner = add) -> Term:
    """Merge two terms with the same label into one that matches anything either of them matches."""
    return Term(
        left.tag,
        left.names,
        _generalise_children(left, right, combine_pages),
        left.optional or right.optional,
        left.literal if left.literal == right.literal else None,
        combine_pages(left.pages, right.pages),
        left.uses + right.uses,
        left.chars + right.chars,
        left.link_chars + right.link_chars,
        (*left.blocks, *right.blocks),
    )


def walk(term: Term) -> Iterator[Term]:
    """Yield a term and all of its descendants in pre-order."""
    yield term
    for child in term.children:
        yield from walk(child)


def generalise_all(terms: Iterable[Term], max_terms: int) -> Term:
    """Merge one or more terms that cover different pages into a single wrapper.

    The cost of a merge grows with the size of the wrapper, so a new wrapper is started whenever the
    current one exceeds ``max_terms``. The partial wrappers are then merged with a tree reduction.
    """
    wrappers: list[Term] = []
    for term in terms:
        if wrappers and sum(1 for _ in walk(wrappers[-1])) <= max_terms:
            wrappers[-1] = generalise(wrappers[-1], term)
        else:
            wrappers.append(term)
    return _merge_occurrences(wrappers, add)


def to_json(wrapper: Term) -> str:
    """Serialize a wrapper to JSON for storage in a table."""
    return json.dumps(wrapper, separators=(",", ":"))


def from_json(text: str) -> Term:
    """Deserialize a wrapper produced by :func:`to_json`."""

    def build_term(fields: list) -> Term:
        tag, names, children, *rest = fields
        return Term(tag, names, [build_term(child) for child in children], *rest)

    return build_term(json.loads(text))


def expression(term: Term) -> str:
    """Format a wrapper as a human-readable regular expression."""
    inner = " ".join(map(expression, term.children))
    if term.tag == GROUP:
        return f"({inner}){'*' if term.optional else '+'}"
    if term.tag == TEXT_TAG:
        pattern = "SLOT" if term.literal is None else "FIXED"
    else:
        pattern = f"<{'.'.join([term.tag, *term.names.split()])}>{inner}</{term.tag}>"
    return f"({pattern})?" if term.optional else pattern


def _make_container(tag: str, names: str, children: Sequence[Term]) -> Term:
    pages, chars, link_chars, blocks = 1, 0, 0, []
    for child in children:
        pages = max(pages, child.pages)
        chars += child.chars
        link_chars += child.link_chars
        blocks += child.blocks
    return Term(
        tag, names, children, False, None, pages, pages, chars, link_chars, blocks
    )


def _make_repeated_group(terms: Iterable[Term]) -> Term:
    """Build a repeated group that matches a run of sibling terms, with one member per label."""
    by_label: dict[tuple[str, str], list[Term]] = {}
    for term in terms:
        for member in _unwrap_group(term):
            by_label.setdefault(member.label, []).append(member)
    members = [_merge_occurrences(occurrences) for occurrences in by_label.values()]
    if len(members) > 1:
        members = [member._replace(optional=True) for member in members]
    return _make_container(GROUP, "", members)


def _merge_occurrences(
    terms: Sequence[Term], combine_pages: PageCountCombiner = max
) -> Term:
    """Merge occurrences of a term by tree reduction, assuming by default that they share pages."""
    mid = len(terms) // 2
    if not mid:
        return terms[0]
    left = _merge_occurrences(terms[:mid], combine_pages)
    right = _merge_occurrences(terms[mid:], combine_pages)
    return generalise(left, right, combine_pages)


def _group_runs(
    terms: Sequence[Term], predicate: Callable[[Term], bool]
) -> Sequence[Term]:
    if len(terms) == 1 and terms[0].tag == TEXT_TAG:
        return terms
    grouped = []
    for is_match, run in groupby(terms, predicate):
        grouped += [_make_repeated_group(run)] if is_match else run
    return grouped


def _generalise_children(
    left: Term, right: Term, combine_pages: PageCountCombiner
) -> Sequence[Term]:
    left_terms = left.children
    right_terms = right.children
    labels = [term.label for term in left_terms]
    if labels == [term.label for term in right_terms] and len(set(labels)) == len(
        labels
    ):
        return [
            generalise(a, b, combine_pages) for a, b in zip(left_terms, right_terms)
        ]
    if left.tag == GROUP:
        right_by_label = {term.label: term for term in right_terms}
        pairs = [(term, right_by_label.pop(term.label, None)) for term in left_terms]
        pairs += [(None, term) for term in right_by_label.values()]
    else:
        pairs = _align_terms(
            _group_matching_runs(left_terms, right_terms),
            _group_matching_runs(right_terms, left_terms),
        )
    merged = [
        generalise(a, b, combine_pages) if a and b else (a or b)._replace(optional=True)
        for a, b in pairs
    ]
    if left.tag == GROUP:
        return merged
    if combine_pages is add:
        merged = _merge_unaligned_terms(
            merged, _get_unique_labels(left_terms) & _get_unique_labels(right_terms)
        )
    merged = _collapse_tandem_repeats(merged)
    return merged if len(merged) <= _MAX_SIBLINGS else [_make_repeated_group(merged)]


def _unwrap_group(term: Term) -> Sequence[Term]:
    return term.children if term.tag == GROUP else [term]


def _is_distinctive(term: Term) -> bool:
    return bool(term.names) or term.tag not in _GENERIC_TAGS


def _get_unique_labels(terms: Sequence[Term]) -> set[tuple[str, str]]:
    """Return the distinctive labels that occur exactly once among the non-prose siblings."""
    elements = (
        member
        for term in terms
        for member in _unwrap_group(term)
        if member.tag not in PROSE_TAGS
    )
    counts = Counter(element.label for element in elements if _is_distinctive(element))
    return {label for label, count in counts.items() if count == 1}


def _merge_unaligned_terms(
    terms: list[Term], labels: set[tuple[str, str]]
) -> list[Term]:
    """Merge the two terms for each of ``labels`` if alignment left them unpaired.

    Wrappers list a host's layouts in first-seen order, which can differ between wrappers. Keeping
    both orders would split the counts of one layout across several terms.
    """
    members = [
        {member.label: member for member in _unwrap_group(term)} for term in terms
    ]
    first_index, duplicates = {}, []
    for i, by_label in enumerate(members):
        for label in by_label:
            if label in labels and first_index.setdefault(label, i) != i:
                duplicates.append((label, first_index[label], i))
    if not duplicates:
        return terms
    for label, *indices in duplicates:
        # Preserve the order of the current page; otherwise merge into the larger group.
        ranks = {i: (bool(members[i][label].blocks), len(members[i])) for i in indices}
        source, target = sorted(ranks, key=ranks.get)
        members[target][label] = generalise(
            members[target][label], members[source].pop(label)
        )
    merged = []
    for term, by_label in zip(terms, members):
        if term.tag == GROUP and by_label:
            merged.append(
                _make_repeated_group(by_label.values())._replace(optional=term.optional)
            )
        else:
            merged += by_label.values()
    return merged


def _group_matching_runs(
    terms: Sequence[Term], other_terms: Sequence[Term]
) -> Sequence[Term]:
    """Group the runs of ``terms`` that match a repeated group in ``other_terms``."""
    for group in (other for other in other_terms if other.tag == GROUP):
        if len(terms) == 1 and terms[0].tag == TEXT_TAG:
            return [_make_repeated_group(terms)]
        records = [member for member in group.children if member.tag not in PROSE_TAGS]
        has_text = len(records) < len(group.children)

        def matches_group(
            term: Term, records: list[Term] = records, has_text: bool = has_text
        ) -> bool:
            return (
                has_text
                if term.tag == GROUP
                else any(_is_similar(term, record) for record in records)
            )

        if records:
            terms = _group_runs(terms, matches_group)
    return terms


class _TermProfile(NamedTuple):
    """Similarity features of a term: the fraction of pages with each label path, and text size."""

    paths: dict[tuple, float]
    size: float


def _build_profile(term: Term) -> _TermProfile:
    paths: dict[tuple, float] = {}

    def visit(node: Term, path: tuple) -> None:
        if node.children and len(path) < _OUTLINE_DEPTH:
            for child in node.children:
                visit(child, path if child.tag == GROUP else (*path, child.label))
        else:
            path = (*path, 2 * node.link_chars > node.chars)
            paths[path] = max(paths.get(path, 0), node.pages / term.pages)

    visit(term, ())
    return _TermProfile(paths, term.chars / term.uses + 1)


def _compute_similarity(left: _TermProfile, right: _TermProfile) -> tuple[float, float]:
    """Return the markup similarity (weighted Jaccard) and the text size ratio, each from 0 to 1."""
    intersection = sum(
        min(weight, right.paths.get(path, 0)) for path, weight in left.paths.items()
    )
    union = sum(left.paths.values()) + sum(right.paths.values()) - intersection
    return intersection / union, min(left.size, right.size) / max(left.size, right.size)


def _is_similar(left: Term, right: Term) -> bool:
    """Return whether two terms could be occurrences of the same pattern.

    Unnamed terms must also have a similar text size.
    """
    if left.label != right.label:
        return False
    if left.tag == GROUP:
        return True
    markup_score, size_ratio = _compute_similarity(
        _build_profile(left), _build_profile(right)
    )
    return (
        markup_score >= 0.4
        if left.names
        else markup_score >= 0.6 and size_ratio >= 0.25
    )


def _align_terms(
    left: Sequence[Term], right: Sequence[Term]
) -> list[tuple[Term | None, Term | None]]:
    """Return the order-preserving alignment of equal labels that maximizes total similarity.

    Unmatched terms are paired with ``None``.
    """
    left_profiles = list(map(_build_profile, left))
    right_profiles = list(map(_build_profile, right))
    scores = [[0.0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i in reversed(range(len(left))):
        # A name or a distinctive tag is enough to pair two terms, regardless of their content.
        is_distinctive = _is_distinctive(left[i])
        for j in reversed(range(len(right))):
            scores[i][j] = max(scores[i + 1][j], scores[i][j + 1])
            if left[i].label == right[j].label:
                markup_score, size_ratio = _compute_similarity(
                    left_profiles[i], right_profiles[j]
                )
                match_score = (
                    scores[i + 1][j + 1]
                    + 0.1 * is_distinctive
                    + markup_score * (1 + size_ratio)
                )
                scores[i][j] = max(scores[i][j], match_score)
    pairs, i, j = [], 0, 0
    while i < len(left) or j < len(right):
        if i < len(left) and scores[i][j] == scores[i + 1][j]:
            pairs.append((left[i], None))
            i += 1
        elif j < len(right) and scores[i][j] == scores[i][j + 1]:
            pairs.append((None, right[j]))
            j += 1
        else:
            pairs.append((left[i], right[j]))
            i, j = i + 1, j + 1
    return pairs


def _collapse_tandem_repeats(terms: list[Term]) -> list[Term]:
    """Collapse optional terms that repeat their adjacent terms into a repeated group."""
    start = 0
    while start < len(terms):
        width = _tandem_repeat_width(terms, start)
        if width:
            repeat = terms[start : start + width]
            optional = all(term.optional for term in repeat)
            terms[start : start + width] = [
                _make_repeated_group(repeat)._replace(optional=optional)
            ]
        start = max(start - 1, 0) if width else start + 1
    return terms


def _tandem_repeat_width(terms: Sequence[Term], start: int) -> int:
    """Return the width of the tandem repeat at index ``start``, or 0 if there is none."""
    pair = terms[start : start + 2]
    for group, other in zip(pair, pair[::-1]):
        if group.tag == GROUP and any(
            _is_similar(other, member) for member in group.children
        ):
            return 2
    for period in range(1, min(_MAX_PERIOD, (len(terms) - start) // 2) + 1):
        halves = (
            terms[start : start + period],
            terms[start + period : start + 2 * period],
        )
        has_optional_half = any(all(term.optional for term in half) for half in halves)
        if has_optional_half and all(map(_is_similar, *halves)):
            return 2 * period
    return 0
