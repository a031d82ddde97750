"""Secret detection with regex rules and sliding-window entropy, using only built-in functions.

Each document is processed within its own row, so there is no shuffle. Cost is roughly linear in
text length, regardless of the number of matches.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import log2
from operator import add
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits, hexdigits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    char,
    coalesce,
    col,
    concat,
    floor,
    get,
    greatest,
    instr,
    least,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)


@dataclass(frozen=True)
class Rule:
    """A regex rule that reports matches whose ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet with an entropy threshold, in ``bits`` per character, for a ``window`` size."""

    name: str
    alphabet: str
    bits: float
    window: int = 20


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    Rule("access", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16,}"),
)

# Each threshold is about two standard deviations below the mean entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("hex", hexdigits, bits=3.0),
    CharacterClass("upper", ascii_uppercase + digits, bits=3.5),
    CharacterClass("lower", ascii_lowercase + digits, bits=3.5),
    CharacterClass("base64", ascii_letters + digits + "+/_-", bits=3.75),
    CharacterClass("hex", hexdigits, bits=2.7, window=16),
    CharacterClass("upper", ascii_uppercase + digits, bits=3.2, window=16),
    CharacterClass("lower", ascii_lowercase + digits, bits=3.2, window=16),
)

# Matches long lower-case alphanumeric runs whose spelling is unlikely in natural language.
_CONSONANT = "[b-df-hj-np-tv-xz]"
_NON_WORD_PATTERN = (
    "(?<![a-z0-9])(?=[a-z0-9]{16})(?=[a-z]*+[0-9])[a-z0-9]*?"
    f"(?:{_CONSONANT}{{5}}|(?:{_CONSONANT}[0-9]*+){{6}}"  # too few vowels
    f"|[jqv]{_CONSONANT}|{_CONSONANT}x|q[aeio]"  # rare bigrams
    "|[0-9][a-z]{1,2}[0-9])"  # one or two letters between digits
)

# Common false positives of the entropy check. Each pattern must match the entire candidate.
ALLOW_LIST = (
    r"[A-Z]?[a-z+/_-]++|[A-Z+/_-]++",  # words, slugs and constants
    f"(?!.*{_NON_WORD_PATTERN})"
    r"(?:[A-Z]?[a-z]{3,}+[0-9]{0,4}+|[A-Za-z0-9]{0,4}[/_-])++[A-Za-z0-9]{0,4}",  # names and paths
    r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}",  # UUIDs
    r"sha(?:1|256|384|512)-.*",  # integrity digests
    r"(?i).*(?:example|placeholder|xxxxxx|abcdefgh|12345678).*",  # placeholders and sequences
)


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Scan all of ``text`` and add ``secrets``, an array of spans (kind, start, end, bits).

    Each rule reports its leftmost non-overlapping matches, which are never suppressed. In addition,
    every long run of characters from ``char_classes`` is an entropy candidate. A candidate is
    reported if one of its windows meets a class's entropy threshold, unless it is on the allow list
    or contained in a rule match. Its kind is ``entropy_<class>`` for the qualifying window with the
    highest entropy; ties go to the earlier class.

    Offsets are zero-based code point positions with an exclusive end. Spans are sorted by start,
    then by rule order. Null or empty text yields no spans. All rows, including duplicates, and all
    other columns are preserved; an existing ``secrets`` column is overwritten.
    """
    text = coalesce(col("text"), lit(""))
    rule_spans = [
        _find_rule_spans(text, rule, sort_order)
        for sort_order, rule in enumerate(rules)
    ]
    entropy_spans = _find_entropy_spans(text, char_classes, allow_list, len(rules))
    spans = _let(
        sort_array(concat(*rule_spans, entropy_spans)), _drop_nested_entropy_spans
    )
    fields = ("kind", "start", "end", "bits")
    return docs.withColumn(
        "secrets",
        transform(
            spans, lambda span: _struct(**{field: span[field] for field in fields})
        ),
    )


def max_window_entropy(run: Column, char_class: CharacterClass) -> Column:
    """Return the maximum Shannon entropy, in bits, over all sliding windows of ``run``.

    ``run`` must contain only characters from the class's alphabet. Entropy is
    ``log2(window) - sum(c * log2(c)) / window`` over a window's character counts ``c``. Each step
    changes only two counts, so the sum is updated incrementally. Returns null if the string is
    shorter than the window.
    """
    window = char_class.window
    alphabet = char_class.alphabet
    terms = [count * log2(count) if count else 0.0 for count in range(window + 1)]
    term_deltas = lit([after - before for before, after in zip(terms, terms[1:])])
    # The window is initially filled with a padding symbol, indexed just past the alphabet.
    padding_index = len(alphabet) + 1

    # Store counts as the code points of a string: unlike an array, it supports single-item updates.
    def get_count(counts: Column, index: Column) -> Column:
        return F.ascii(substring(counts, index, 1))

    def slide_window(state: Column, step: Column) -> Column:
        counts = state["counts"]
        incoming = step["enters"]
        outgoing = step["leaves"]
        out_count = get_count(counts, outgoing) - 1
        in_count = get_count(counts, incoming) - (incoming == outgoing).cast("int")
        total = state["total"] - term_deltas[out_count] + term_deltas[in_count]
        return _struct(
            counts=overlay(
                overlay(counts, char(out_count), outgoing), char(in_count + 1), incoming
            ),
            total=total,
            lowest=when(step["is_full"], least(state["lowest"], total)),
        )

    def build_steps(char_indices: Column) -> Column:
        return transform(
            char_indices,
            lambda char_index, i: _struct(
                enters=char_index,
                leaves=coalesce(get(char_indices, i - window), lit(padding_index)),
                is_full=i >= window - 1,
            ),
        )

    char_indices = transform(
        split(run, ""), lambda character: instr(lit(alphabet), character)
    )
    initial_state = _struct(
        counts=lit("\0" * len(alphabet) + chr(window)),
        total=lit(terms[window]),
        lowest=lit(None).cast("double"),
    )
    return (
        log2(window)
        - aggregate(_let(char_indices, build_steps), initial_state, slide_window)[
            "lowest"
        ]
        / window
    )


def _find_rule_spans(text: Column, rule: Rule, sort_order: int) -> Column:
    def meets_min_length(match: Column) -> Column:
        value = regexp_extract(match["value"], rule.pattern, rule.group)
        return length(value) >= rule.min_length

    finding = _struct(kind=lit(rule.kind), bits=lit(None).cast("double"))
    matches = F.filter(_find_matches(text, rule.pattern), meets_min_length)
    return transform(matches, lambda match: _make_span(match, sort_order, finding))


def _find_entropy_spans(
    text: Column,
    char_classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
    sort_order: int,
) -> Column:
    def build_run_pattern(alphabet: str, min_length: int) -> str:
        char_pattern = _to_regex_char_class(alphabet)
        return f"(?<!{char_pattern}){char_pattern}{{{min_length},}}"

    def score_candidate(candidate: Column, char_class: CharacterClass) -> Column:
        pattern = lit(build_run_pattern(char_class.alphabet, char_class.window))
        runs = regexp_extract_all(candidate, pattern, 0)
        precedence = lit(-char_classes.index(char_class))
        kind = lit(f"entropy_{char_class.name}")
        return _let(
            array_max(transform(runs, lambda run: max_window_entropy(run, char_class))),
            lambda bits: when(
                bits >= char_class.bits,
                _struct(bits=bits, precedence=precedence, kind=kind),
            ),
        )

    def classify_match(match: Column) -> Column:
        finding = array_max(
            array(*(score_candidate(match["value"], cls) for cls in char_classes))
        )
        return _let(
            finding,
            lambda best: when(best.isNotNull(), _make_span(match, sort_order, best)),
        )

    alphabet = "".join(cls.alphabet for cls in char_classes)
    candidates = _find_matches(
        text, build_run_pattern(alphabet, min(cls.window for cls in char_classes))
    )
    allow_pattern = "^(?:" + "|".join(f"(?:{pattern})" for pattern in allow_list) + ")$"
    filtered_candidates = F.filter(
        candidates, lambda match: ~match["value"].rlike(allow_pattern)
    )
    return array_compact(transform(filtered_candidates, classify_match))


def _to_regex_char_class(alphabet: str) -> str:
    """Build a regex character class from ranges, which Java matches far faster than literals."""
    codes = set(map(ord, alphabet))
    range_starts = sorted(code for code in codes if code - 1 not in codes)
    range_ends = sorted(code for code in codes if code + 1 not in codes)
    ranges = (
        f"{re.escape(chr(a))}-{re.escape(chr(b))}"
        for a, b in zip(range_starts, range_ends)
    )
    return f"[{''.join(sorted(ranges, reverse=True))}]"


def _make_span(match: Column, sort_order: int, finding: Column) -> Column:
    """Build a span struct. The field order determines how spans are sorted."""
    return _struct(
        start=match["start"],
        place=lit(sort_order),
        end=match["end"],
        kind=finding["kind"],
        bits=finding["bits"],
    )


def _drop_nested_entropy_spans(spans: Column) -> Column:
    """Drop entropy spans that are contained in an earlier span. ``spans`` must be sorted."""

    def drop_nested(running_max_end: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: span["bits"].isNull()
            | (i == 0)
            | (span["end"] > running_max_end[i - 1]),
        )

    return _let(_prefix_scan(spans["end"], greatest), drop_nested)


def _find_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``value``, ``start`` and ``end``, derived from match and gap lengths."""

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        strides = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        matches = zip_with(
            values,
            _prefix_scan(strides, add),
            lambda value, end: _struct(value=value, start=end - length(value), end=end),
        )
        return when(size(values) > 0, matches).otherwise(array())

    return _let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute running sums or maxima of non-negative numbers in about ``log2(size)`` passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        offset = F.pow(2, level).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - offset), lit(0)))
        )

    def scan(values: Column) -> Column:
        levels = sequence(lit(0), floor(F.log2(size(values) + 1)))
        return aggregate(levels, values, scan_step)

    return _let(numbers, scan)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, as Spark does not reuse subexpressions in lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def _struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
