"""Small groups of similar shingle sets, each stored as a token union and a membership bitmap."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgerflow.llm.shingles import JaccardThreshold

# Maximum size of a group's membership matrix (members x tokens). A single set may exceed it.
_MAX_CELLS = 2 << 20

PACKED_GROUP_TYPE = pa.struct(
    {"members": pa.binary(), "tokens": pa.list_(pa.int64()), "bits": pa.binary()}
)
_MEMBER_DTYPE = np.dtype([("key", "V16"), ("copies", np.int64)])


class TokenSet(NamedTuple):
    """A distinct set of sorted ``tokens`` and the number of rows that have exactly that set."""

    key: bytes
    copies: int
    tokens: np.ndarray


@dataclass(frozen=True)
class TokenSetGroup:
    """Token sets where ``holds[i, j]`` means member ``i`` has token ``j`` of the sorted ``union``."""

    members: np.ndarray
    union: np.ndarray
    holds: np.ndarray

    @classmethod
    def of(cls, members: list[TokenSet], union: np.ndarray) -> TokenSetGroup:
        membership = np.zeros((len(members), len(union)), bool)
        for row, member in zip(membership, members):
            row[np.searchsorted(union, member.tokens)] = True
        return cls(
            np.array([member[:2] for member in members], _MEMBER_DTYPE),
            union,
            membership,
        )

    @classmethod
    def unpack(cls, packed: pa.StructScalar) -> TokenSetGroup:
        members = np.frombuffer(packed["members"].as_py(), _MEMBER_DTYPE)
        union = packed["tokens"].values.to_numpy()
        bits = np.frombuffer(packed["bits"].as_py(), np.uint8)
        membership = np.unpackbits(bits, count=len(members) * len(union))
        return cls(members, union, membership.reshape(len(members), -1).view(bool))

    def pack(self) -> dict:
        bits = np.packbits(self.holds).tobytes()
        return {"members": self.members.tobytes(), "tokens": self.union, "bits": bits}

    @property
    def sizes(self) -> np.ndarray:
        return self.holds.sum(axis=1)


def group_token_sets(
    sorted_sets: Iterable[TokenSet], max_members: int
) -> Iterator[TokenSetGroup]:
    """Group consecutive sets, adding a set if at least half of its tokens are in the union."""
    members, union = [], np.empty(0, np.int64)
    for member in sorted_sets:
        new_tokens = np.setdiff1d(member.tokens, union, assume_unique=True)
        n_cells = (len(members) + 1) * (len(union) + len(new_tokens))
        is_full = len(members) == max_members or n_cells > _MAX_CELLS
        if members and (is_full or 2 * len(new_tokens) > len(member.tokens)):
            yield TokenSetGroup.of(members, np.sort(union))
            members = []
            union = union[:0]
            new_tokens = member.tokens
        members.append(member)
        union = np.concatenate([union, new_tokens])
    if members:
        yield TokenSetGroup.of(members, np.sort(union))


def select_probe_tokens(
    group: TokenSetGroup,
    shared_tokens: np.ndarray,
    group_counts: np.ndarray,
    similarity: JaccardThreshold,
) -> list[tuple[int, int, int]]:
    """Select the tokens used to look up other groups, as ``(token, min_size, max_partner_size)``.

    ``group_counts`` gives the number of groups containing each of the ``shared_tokens``; all other
    tokens occur only in this group. This is prefix filtering: with tokens ordered by ascending
    frequency, the first token that two similar sets have in common falls in a short prefix of
    both. For each prefix token, ``min_size`` is the size of the smallest member with that token in
    its prefix, and ``max_partner_size`` is the size of the largest set that could still meet the
    threshold given those members' remaining tokens.
    """
    tokens = shared_tokens[np.lexsort([shared_tokens, group_counts])]
    membership = group.holds[:, np.searchsorted(group.union, tokens)]
    sizes = group.sizes[:, None]
    remaining = np.cumsum(membership[:, ::-1], axis=1)[:, ::-1]
    in_prefix = membership & (sizes - remaining <= similarity.spare(sizes))
    max_partner_size = (
        remaining * (100 + similarity.percent) // similarity.percent - sizes
    )
    columns = (
        tokens,
        np.where(in_prefix, sizes, sizes.max()).min(axis=0),
        (max_partner_size * in_prefix).max(axis=0),
    )
    return list(zip(*(column[in_prefix.any(axis=0)].tolist() for column in columns)))


def find_similar_pairs(
    queries: TokenSetGroup, group: TokenSetGroup, similarity: JaccardThreshold
) -> np.ndarray:
    """Return a boolean matrix of the similar pairs between members of ``queries`` and ``group``.

    A query's overlap with the group's union is an upper bound on its overlap with any member.
    Exact overlaps are computed only for queries whose bound can meet the threshold.
    """
    _, query_indices, group_indices = np.intersect1d(
        queries.union, group.union, True, return_indices=True
    )
    query_membership = queries.holds[:, query_indices]
    sizes = queries.sizes
    is_candidate = sizes - query_membership.sum(axis=1) <= similarity.spare(sizes)
    links = np.zeros((len(queries.members), len(group.members)), bool)
    if is_candidate.any():
        overlap = query_membership[is_candidate].astype(float) @ group.holds[
            :, group_indices
        ].T.astype(float)
        links[is_candidate] = similarity.holds(
            overlap, sizes[is_candidate, None], group.sizes
        )
    return links


def summarise_links(
    members: np.ndarray, links: np.ndarray
) -> list[tuple[bytes, bytes, int]]:
    """Reduce a symmetric adjacency matrix to one row per linked member instead of one per pair.

    Each row contains the member's key, the smallest key in its connected component under ``links``
    and the number of input rows it is directly linked to.
    """
    order = sorted(
        np.flatnonzero(links.any(axis=1)), key=lambda i: bytes(members["key"][i])
    )
    members, links = members[order], links[np.ix_(order, order)]
    keys = members["key"]
    n_links = links @ members["copies"]
    roots = np.arange(len(members))
    while True:
        new_roots = np.where(links, roots, roots[:, None]).min(
            axis=1, initial=len(roots)
        )
        if np.array_equal(new_roots, roots):
            return list(zip(keys.tolist(), keys[roots].tolist(), n_links.tolist()))
        roots = new_roots[new_roots]
