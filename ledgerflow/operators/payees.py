"""Normalize raw bank payees into short, stable labels and cluster their spelling variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, length

from ledgerflow.functions.text import normalize_payee, strip_payee_noise
from ledgerflow.operators.graph import connected_components
from ledgerflow.operators.relational import (
    broadcast_if_small,
    containment_join,
    first_per_key,
    with_surrogate_key,
    repartition_for_explode,
    skew_join,
    ensure_parallelism,
)
from ledgerflow.session import materialize

# Up to this many rules, a household's known payees are joined as one array and scanned in order.
MAX_LISTED_PAYEES = 512

# Shorter labels are excluded from fuzzy matching because they produce false positives.
MIN_VARIANT_LENGTH = 8


def build_payee_dictionary(rules: DataFrame) -> DataFrame:
    """Return each household's known payees; matches rank by ``precedence``, then ``known_payee``."""
    return rules.selectExpr(
        "owner_id", "-octet_length(payee) AS precedence", "payee AS known_payee"
    ).distinct()


def _match_by_list(df: DataFrame, dictionary: DataFrame, text: str) -> DataFrame:
    payee_lists = dictionary.groupBy("owner_id").agg(
        expr(
            "sort_array(collect_list(struct(precedence, known_payee))).known_payee AS _known"
        )
    )
    first_match = expr(
        f"get(filter(_known, candidate -> contains({text}, candidate)), 0)"
    )
    with_lists = skew_join(df, payee_lists, ["owner_id"], "left")
    return with_lists.withColumn("known_payee", first_match).drop("_known")


def _match_by_join(df: DataFrame, dictionary: DataFrame, text: str) -> DataFrame:
    distinct_texts = repartition_for_explode(
        df.select("owner_id", text).distinct(), text
    )
    matches = containment_join(
        distinct_texts, dictionary, text, "known_payee", ["owner_id"]
    )
    best_matches = first_per_key(
        matches, ["owner_id", text], ["precedence", "known_payee"]
    )
    return skew_join(df, best_matches, ["owner_id", text], "left").drop("precedence")


def match_known_payees(df: DataFrame, rules: DataFrame, text: str) -> DataFrame:
    """Add ``known_payee``: the longest payee in the household's rules contained in ``text``.

    Households with more than ``MAX_LISTED_PAYEES`` rules use a containment join instead of an
    array scan.
    """
    dictionary = build_payee_dictionary(rules)
    large_households = (
        rules.groupBy("owner_id").count().filter(col("count") > MAX_LISTED_PAYEES)
    )
    if large_households.isEmpty():
        return _match_by_list(df, dictionary, text)
    large_households = broadcast_if_small(large_households)
    list_inputs = (
        skew_join(side, large_households, ["owner_id"], "anti")
        for side in (df, dictionary)
    )
    join_inputs = (
        skew_join(side, large_households, ["owner_id"], "semi")
        for side in (df, dictionary)
    )
    return _match_by_list(*list_inputs, text).unionByName(
        _match_by_join(*join_inputs, text)
    )


def clean_payees(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Derive ``clean_payee`` from ``payee``, and set ``known`` to true if it came from a rule."""
    normalized = df.withColumn("_normalized", normalize_payee("payee"))
    return (
        match_known_payees(normalized, rules, "_normalized")
        .withColumns(
            {
                "clean_payee": coalesce(
                    "known_payee", strip_payee_noise(col("_normalized"))
                ),
                "known": expr("known_payee IS NOT NULL"),
            }
        )
        .drop("_normalized", "known_payee")
    )


def get_relabelled_transactions(transactions: DataFrame, rules: DataFrame) -> DataFrame:
    """Return transactions relabelled by the current rules, with the prior ``old_clean_payee``."""
    with_old_label = ensure_parallelism(transactions).withColumn(
        "old_clean_payee", col("clean_payee")
    )
    return (
        clean_payees(with_old_label, rules)
        .filter("NOT clean_payee <=> old_clean_payee")
        .drop("known")
    )


def _build_prefix_edges(labels: DataFrame) -> DataFrame:
    """Return edges from each label to the labels that are whole-word prefixes of it."""
    prefixes = (
        labels.selectExpr("*", "explode(sequence(1, length(clean_payee))) AS position")
        .filter(
            f"position > {MIN_VARIANT_LENGTH} AND substr(clean_payee, position, 1) = ' '"
        )
        .selectExpr(
            "owner_id", "node", "left(clean_payee, position - 1) AS clean_payee"
        )
    )
    full_labels = labels.withColumnRenamed("node", "neighbour")
    return skew_join(prefixes, full_labels, ["owner_id", "clean_payee"]).select(
        "node", "neighbour"
    )


def _build_typo_edges(labels: DataFrame) -> DataFrame:
    """Return enough edges to connect all labels at edit distance 1, without pairwise comparison.

    Each label is expanded into itself (position 0) and all of its single-character deletions.
    Labels that match after a deletion at the same position differ by one substitution, and are all
    linked to the smallest node among them. A deletion that matches a full label indicates one
    insertion. The number of labels sharing a ``remainder`` is bounded by the alphabet size, not by
    the data volume.
    """
    positions = labels.selectExpr(
        "*", "explode(sequence(0, length(clean_payee))) AS position"
    )
    deletions = positions.selectExpr(
        "owner_id",
        "node",
        "position",
        "left(clean_payee, position - 1) || substr(clean_payee, position + 1) AS remainder",
    )
    window = Window.partitionBy("remainder", "owner_id").orderBy("position")
    substitution_match = F.min("node").over(
        window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    insertion_match = F.min(expr("IF(position = 0, node, NULL)")).over(window)
    matches = deletions.select(
        "node", substitution_match.alias("replaced"), insertion_match.alias("extended")
    )
    return matches.selectExpr("node", "explode(array(replaced, extended)) AS neighbour")


def payee_variant_groups(transactions: DataFrame) -> DataFrame:
    """Cluster each household's labels by transitive similarity; the most frequent is canonical."""
    label_counts = (
        transactions.filter("clean_payee IS NOT NULL")
        .groupBy("owner_id", "clean_payee")
        .agg(expr("count(*) AS transactions"))
    )
    labels = materialize(
        with_surrogate_key(label_counts, ["owner_id", "clean_payee"], "node")
    )
    candidates = labels.filter(length("clean_payee") >= MIN_VARIANT_LENGTH)
    edges = _build_prefix_edges(candidates).union(
        _build_typo_edges(repartition_for_explode(candidates, "node"))
    )
    members = labels.join(connected_components(edges), "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    groups = members.groupBy("component").agg(
        expr(
            "min_by(clean_payee, struct(-transactions, clean_payee)) AS canonical_payee"
        ),
        expr("count(*) AS group_size"),
    )
    return skew_join(members, groups, ["component"]).drop("component", "node")
