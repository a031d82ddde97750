"""Mix sources to target weights with pivotal dependent rounding, using only DataFrame functions.

A source's target sets the sampling rate of its documents, for example 1.4. Each document gets the
integer part as copies, and the fractional parts are rounded in pairs: two documents combine their
expected word counts and one of them, chosen at random, is rounded fully up or down. This preserves
both the expected values and the source total (Deville and Tillé, "Unequal probability sampling
without replacement through a splitting method", 1998). Rounding runs as a tree aggregation in which
each node passes only its one undecided document to its parent, so a source of any size is
distributed across all tasks.

The undecided document at the root tends to be very long, since short documents have too little
mass to round it up or down. The landing phase rounds it and flips a few already decided documents
to offset the rounding error.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ledgerflow.llm.sampling import hash_uniform
from ledgerflow.operators.relational import (
    broadcast_if_small,
    prevent_broadcast,
    with_global_row_number,
    skew_join,
)
from ledgerflow.session import materialize_with_stats

Weights = Mapping[str | None, float] | Sequence[float]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Number of nodes per tree level whose decided documents ("spares") the landing phase may flip.
_SPARE_NODES = 4

# Keep the last document's random rounding if the residual error is at most this fraction of its size.
_LANDING_TOLERANCE = 0.01


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 64,
) -> DataFrame:
    """Compute how many ``copies`` of each row (``doc_id``, ``source``, ``text``) to sample.

    Sizes are whitespace-delimited word counts. The mix contains ``share`` of all words, allocated
    to sources by ``weights``: either a mapping by name (unlisted sources get weight 0), or a
    sequence assigned round-robin to the sources in code point order. Each target is capped at
    ``max_copies`` times the source size, and the excess is redistributed to the other sources by
    weight. A source's sampled word count differs from its target by about one of its short
    documents, and never by more than half its longest. The plan is deterministic for the same rows
    and ``seed``, regardless of row order.

    Returns one row per input row: ``doc_id``, ``source``, ``fingerprint``, ``size``,
    ``source_size``, ``target``, ``copies`` and ``taken`` (copies times size). Other input columns
    are ignored. A null source is treated as a separate source and sorts last. Null or blank text
    has size 0 and is never sampled. Duplicate rows (same id, source and text) all count, and are
    rounded as one document; null ids get no special handling. Empty input gives an empty plan.
    """
    size = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("long")
    doc_sizes = materialize_with_stats(
        docs.select("doc_id", *_row_key_columns(), size.alias("size"))
    )
    source_totals = doc_sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"), ceil(count("*") / fan_in).alias("leaves")
    )
    sources = _with_targets(
        materialize_with_stats(_with_weights(source_totals, weights)), share, max_copies
    )
    max_leaves = sources.agg(F.max("leaves")).first()[0] or 1
    docs_with_targets = skew_join(doc_sizes, broadcast_if_small(sources), ["origin"])

    rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
    leaf = pmod(xxhash64("fingerprint", lit(seed)), "leaves")
    fractions = (
        docs_with_targets.filter(rate % 1 > 0)
        .groupBy("origin", leaf.alias("node"), "fingerprint")
        .agg(
            F.sum("size").alias("size"), (F.sum("size") * F.max(rate % 1)).alias("mass")
        )
    )
    rounded_up = _run_pivotal_sampling(fractions, max_leaves, fan_in, seed).withColumn(
        "extra", lit(1)
    )
    copies = floor(rate) + coalesce("extra", lit(0))
    return skew_join(
        docs_with_targets,
        prevent_broadcast(rounded_up),
        ["origin", "fingerprint"],
        "left",
    ).select(
        "doc_id",
        "origin.source",
        "fingerprint",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row as planned by :func:`plan_mix`, adding a 1-based ``copy`` index.

    All other columns are preserved; an existing ``copy`` column is replaced.
    """
    copy_counts = (
        plan.filter("copies > 0")
        .select(_row_key_columns()[0], "fingerprint", "copies")
        .distinct()
    )
    keyed_docs = docs.select(struct("*").alias("row"), *_row_key_columns())
    joined = skew_join(
        keyed_docs, prevent_broadcast(copy_counts), ["origin", "fingerprint"]
    )
    output_columns = [
        col("row")[name].alias(name) for name in docs.columns if name.lower() != "copy"
    ]
    return joined.select(
        *output_columns, explode(sequence(lit(1), "copies")).alias("copy")
    )


def _row_key_columns() -> list[Column]:
    """Return the join keys of a row. The source is wrapped in a struct to make joins null-safe."""
    fingerprint = xxhash64("doc_id", "text")
    return [struct("source").alias("origin"), fingerprint.alias("fingerprint")]


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    source = col("origin.source")
    if isinstance(weights, Mapping):
        weight_cases = (
            when(source.eqNullSafe(name), float(weights[name])) for name in weights
        )
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    ranked = with_global_row_number(sources, [source.asc_nulls_last()], "rank")
    weight_array = lit([float(weight) for weight in weights])
    return ranked.withColumn("weight", weight_array[col("rank") % len(weights)]).drop(
        "rank"
    )


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources cover the rest."""
    cap = col("source_size") * max_copies
    level = 0.0
    while True:
        is_capped = cap <= level * col("weight")
        remaining_words = share * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        next_level = sources.agg(try_divide(remaining_words, uncapped_weight)).first()[
            0
        ]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", least(cap, level * col("weight")))
        level = next_level


def _run_pivotal_sampling(
    undecided: DataFrame, num_nodes: int, fan_in: int, seed: int
) -> DataFrame:
    """Return the documents whose ``mass`` (expected extra words) is rounded up to their ``size``."""
    empty_document = struct(
        lit(0).cast("long").alias("size"),
        lit(0).cast("long").alias("fingerprint"),
        lit(0.0).alias("mass"),
    )
    initial_state = struct(
        empty_document.alias("undecided"), array().cast("array<long>").alias("full")
    )
    document = struct("size", "fingerprint", "mass")
    # Pair the largest documents first, which tends to leave a small one undecided.
    sorted_docs = _collect_sorted_desc(document)
    outcome = aggregate(
        sorted_docs, initial_state, lambda state, doc: _pivotal_step(state, doc, seed)
    )
    spares = when(col("node") < _SPARE_NODES, sorted_docs)

    levels = []
    while num_nodes:
        by_node = undecided.groupBy("origin", "node")
        level = materialize_with_stats(
            by_node.agg(outcome.alias("outcome"), spares.alias("spares"))
        )
        levels.append(level)
        undecided = level.selectExpr(
            "origin", f"node DIV {fan_in} AS node", "outcome.undecided.*"
        )
        num_nodes = -(-num_nodes // fan_in) if num_nodes > 1 else 0
    decided = reduce(DataFrame.unionByName, levels).select(
        "origin", "outcome.*", "spares"
    )
    landing_result = _run_landing_phase(
        undecided.select("origin", document.alias("last")), decided, seed
    )
    rounded_up = (
        decided.filter("spares IS NULL")
        .select("origin", "full")
        .unionByName(landing_result)
    )
    return rounded_up.select("origin", explode("full").alias("fingerprint"))


def _collect_sorted_desc(document: Column) -> Column:
    return sort_array(collect_list(document), asc=False)


def _run_landing_phase(
    last_docs: DataFrame, decided: DataFrame, seed: int
) -> DataFrame:
    """Round each source's ``last`` document and list the rounded-up ones, spares included, in ``full``.

    The direction is random, unless flipping spares can only offset the opposite outcome.
    """
    spare, last = col("spare"), col("last")
    is_rounded_up = array_contains("full", spare["fingerprint"])
    spares_by_source = (
        decided.select("origin", "full", "undecided", explode("spares").alias("spare"))
        .filter("spare.fingerprint <> undecided.fingerprint")
        .unionByName(last_docs, allowMissingColumns=True)
        .groupBy("origin")
        .agg(
            F.max("last").alias("last"),
            _collect_sorted_desc(when(is_rounded_up, spare)).alias("ups"),
            _collect_sorted_desc(when(~is_rounded_up, spare)).alias("downs"),
        )
    )
    adjustments = spares_by_source.withColumns(
        {
            "dropped": _fill_gap_greedily(last["size"] - last["mass"], col("ups")),
            "added": _fill_gap_greedily(last["mass"], col("downs")),
        }
    )
    error_up = col("dropped.gap")
    error_down = col("added.gap")
    tolerance = _LANDING_TOLERANCE * last["size"]
    should_round_up = when(
        hash_uniform(last["fingerprint"], lit(seed)) * last["size"] < last["mass"],
        error_up <= greatest(error_down, tolerance),
    ).otherwise(error_down > greatest(error_up, tolerance))
    selected_if_up = array_append(
        array_except("ups.fingerprint", "dropped.chosen"), last["fingerprint"]
    )
    selected_if_down = concat("ups.fingerprint", "added.chosen")
    return adjustments.select(
        "origin",
        when(should_round_up, selected_if_up).otherwise(selected_if_down).alias("full"),
    )


def _fill_gap_greedily(word_budget: Column, spares: Column) -> Column:
    """Return the spares ``chosen``, largest first, to fit ``word_budget``, and the remaining ``gap``."""

    def add_if_fits(state: Column, spare: Column) -> Column:
        chosen = array_append(state["chosen"], spare["fingerprint"])
        next_state = struct(
            (state["gap"] - spare["size"]).alias("gap"), chosen.alias("chosen")
        )
        return when(spare["size"] <= F.round(state["gap"]), next_state).otherwise(state)

    initial_state = struct(
        word_budget.alias("gap"), array().cast("array<long>").alias("chosen")
    )
    return aggregate(spares, initial_state, add_if_fits)


def _pivotal_step(state: Column, incoming: Column, seed: int) -> Column:
    """Assign the combined mass of two documents to one of them, and any overflow to the other."""
    current = state["undecided"]
    mass = current["mass"] + incoming["mass"]
    max_mass = least(current["size"], mass)
    min_mass = greatest(mass - incoming["size"], lit(0.0))
    draw = hash_uniform(current["fingerprint"], incoming["fingerprint"], lit(seed))

    def assign_mass(selected: Column, other: Column) -> Column:
        overflow_state = struct(
            other.withField("mass", mass - selected["size"]).alias("undecided"),
            array_append(state["full"], selected["fingerprint"]).alias("full"),
        )
        merged_state = state.withField("undecided", selected.withField("mass", mass))
        return when(mass >= selected["size"], overflow_state).otherwise(merged_state)

    # This probability preserves the expected mass of the current document, and so of the incoming one.
    is_current_selected = draw * (max_mass - min_mass) < current["mass"] - min_mass
    return when(is_current_selected, assign_mass(current, incoming)).otherwise(
        assign_mass(incoming, current)
    )
