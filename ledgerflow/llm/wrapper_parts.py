"""Partition large wrappers by path, so that a page loads only the parts it can match.

A term's path is a hash of its named ancestors and, if it is named, the term itself. Alignment only
pairs terms with equal labels, so a page cannot match a term whose path it does not contain.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Container, Iterable
from hashlib import blake2b
from itertools import count

from ledgerflow.llm.wrappers import GROUP, Term


def count_paths(term: Term) -> Counter[str]:
    """Count the occurrences of the element at each path. The root has the empty path."""
    path_counts = Counter({"": term.uses})

    def visit(parent: Term, parent_path: str) -> None:
        for child in parent.children:
            path = _hash_path(parent_path, child)
            if child.names:
                path_counts[path] += child.uses
            visit(child, path)

    visit(term, "")
    return path_counts


def prune_paths(term: Term, paths: Container[str], parent_path: str = "") -> Term:
    """Return the wrapper with the named elements at ``paths`` removed."""
    child_paths = ((child, _hash_path(parent_path, child)) for child in term.children)
    children = [
        prune_paths(child, paths, path)
        for child, path in child_paths
        if not (child.names and path in paths)
    ]
    return term._replace(children=children)


def split(wrapper: Term) -> dict[str, str]:
    """Serialize a wrapper to one JSON string per path, keeping each term's counts and position."""
    parts: dict[str, list] = {}
    term_ids = count()

    def visit(
        term: Term, parent_id: int | None, parent_path: str, in_group: bool
    ) -> None:
        term_id = next(term_ids)
        path = _hash_path(parent_path, term)
        # Store sequence elements under the parent's path: even an element that is missing from
        # a page is needed to separate its neighbours.
        part = parts.setdefault(path if in_group else parent_path, [])
        part.append((term_id, parent_id, term._replace(children=())))
        for child in term.children:
            visit(child, term_id, path, term.tag == GROUP)

    visit(wrapper, None, "", False)
    return {
        path: json.dumps(part, separators=(",", ":")) for path, part in parts.items()
    }


def assemble_wrapper(parts: Iterable[str]) -> Term:
    """Rebuild the wrapper for a page from the :func:`split` output for that page's paths."""
    terms: dict[int, Term] = {}
    for term_id, parent_id, fields in sorted(
        entry for part in parts for entry in json.loads(part)
    ):
        terms[term_id] = Term(*fields)
        if parent_id is not None:
            terms[parent_id].children.append(terms[term_id])
    return terms[0]


def _hash_path(parent_path: str, term: Term) -> str:
    if not term.names:
        return parent_path
    return blake2b(
        f"{parent_path} {term.tag} {term.names}".encode(), digest_size=16
    ).hexdigest()
