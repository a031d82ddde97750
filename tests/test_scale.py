"""Tests for parallelism on large, skewed data and for code paths used only by large inputs."""

import random
import re
from contextlib import contextmanager

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, desc, expr, lit

from ledgerflow import schemas
from ledgerflow.jobs import migrate
from ledgerflow.operators import (
    anomalies,
    correlations,
    graph,
    loading,
    payees,
    performance,
    quotes,
    ranks,
    recurring,
    relational,
    spending,
)
from ledgerflow.sources import store as stores
from ledgerflow.sources.inbox import pending_files
from tests.builders import LOOKUPS, TODAY
from tests.compare import (
    assert_same_table,
    collect_column,
    collect_rows,
    run_reference_sql,
)
from tests.test_against_sql import QUERIES

# Lower Spark's size thresholds so that small test data is planned like cluster-scale data.
LARGE_DATA_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
}


@contextmanager
def configured(spark, settings):
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def shuffled_by(spark):
    """Return a function that executes a DataFrame and lists its shuffle row counts, descending."""

    def iter_shuffle_row_counts(node):
        name = node.nodeName()
        if name.endswith("QueryStage"):
            yield from iter_shuffle_row_counts(node.plan())
        if name == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        for index in range(node.children().size()):
            yield from iter_shuffle_row_counts(node.children().apply(index))

    def measure_shuffles(df):
        with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            df.collect()
        plan = df._jdf.queryExecution().executedPlan().executedPlan()
        return sorted(iter_shuffle_row_counts(plan), reverse=True)

    return measure_shuffles


@pytest.fixture
def hot_transactions(spark):
    """Return skewed transactions: a third share the same household, payee, amount and date."""
    return spark.range(0, 150_000, 1, 8).selectExpr(
        "id",
        "IF(id % 3 = 0, 1, id + 1) AS owner_id",
        "id % 7 AS account_id",
        "DATE '2024-01-10' AS date",
        "'RENT' AS clean_payee",
        "'CARTE X' AS memo",
        "CAST(10 AS decimal(10,2)) AS amount",
        "id % 2 = 0 AS is_expense",
        "BIGINT(NULL) AS user_tag_category_id",
        "false AS user_ignore_transaction",
    )


@pytest.mark.parametrize("report", [report.name for report in schemas.REPORT_TABLES])
def test_reports_avoid_python_udfs_nested_loop_joins_and_unused_columns(
    spark, small_dir, plan_of, report
):
    plan = plan_of(QUERIES[report](spark, small_dir), "formatted")
    assert not any(
        word in plan for word in ("Python", "Cartesian", "NestedLoop", "imported_at")
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, plan_of):
    plan = plan_of(QUERIES["frequent_payees"](spark, small_dir), "formatted")
    assert (
        "ReadSchema: struct<clean_payee:string,user_ignore_transaction:boolean>" in plan
    )
    assert "IsNotNull(clean_payee)" in plan


def test_reports_avoid_redundant_scans_of_large_tables(spark, small_dir, plan_of):
    """Monthly flows, cost-basis periods and packed quotes are materialized once, upstream."""
    net_worth_plan = plan_of(
        QUERIES["net_worth_15_months"](spark, small_dir), "formatted"
    )
    assert net_worth_plan.count("bank_transactions.parquet") == 1
    assert "GreaterThan(date,2024-03-31)" in net_worth_plan
    valuation_plan = plan_of(
        QUERIES["portfolio_daily_valuation"](spark, small_dir), "formatted"
    )
    assert not re.search(r"security_(prices|operations)\.parquet", valuation_plan)


def test_valuation_shuffles_holdings_with_quotes_once(spark, small_dir, plan_of):
    with configured(spark, LARGE_DATA_CONFIG):
        plan = plan_of(
            QUERIES["portfolio_daily_valuation"](spark, small_dir), "formatted"
        )
    shuffles = re.findall(r"\) Exchange\nInput.*owner_id.*", plan)
    assert (
        len(
            [
                node
                for node in shuffles
                if re.search("quotes|closes|close_price|totals", node)
            ]
        )
        == 1
    )
    assert not any("cost_price" in node for node in shuffles)


def test_loads_push_down_key_ranges_to_stored_tables(spark, make_store, plan_of):
    tables = (
        schemas.TRANSACTIONS,
        schemas.BALANCES,
        schemas.OPERATIONS,
        schemas.PRICES,
    )
    store = make_store({table: [{}] for table in tables})
    transactions, balances, operations, prices = map(store.read, tables)
    batch = spark.sql(
        """
        SELECT *, 1L file_id, 1 position, 1L owner_id, 1L account_id, 'XX1' isin, 1 quantity,
            '' payee, '' memo, 1 amount, 1 balance
        FROM VALUES (7L, DATE '2001-02-03'), (9000L, DATE '2024-05-06') t (transaction_id, date)"""
    )
    empty_rules = store.read(schemas.CATEGORY_RULES)
    plan = plan_of(
        loading.get_new_transactions(batch, transactions, empty_rules), "formatted"
    )
    assert "LessThanOrEqual(id,7)" in plan and "GreaterThanOrEqual(id,9000)" in plan
    for new_rows in (
        loading.get_new_balances(batch, balances),
        loading.get_new_operations(batch, operations),
        quotes.new_prices(batch, prices),
    ):
        plan = plan_of(new_rows, "formatted")
        assert "LessThanOrEqual(date,2001-02-03)" in plan
        assert "GreaterThanOrEqual(date,2024-05-06)" in plan
    store.append(schemas.PRICES, prices.withColumn("id", lit(50)))
    assert "GreaterThanOrEqual(id,50)" in plan_of(
        store.top(schemas.PRICES), "formatted"
    )


def test_range_pushdown_keeps_all_matching_keys(spark):
    table = spark.range(-60, 61).selectExpr(
        "BIGINT(signum(id) * pow(2, abs(id))) AS id"
    )
    batch = table.filter("id % 3 <> 1").union(spark.sql("SELECT BIGINT(NULL)"))
    assert collect_rows(
        relational.filter_by_batch_keys(table, batch, ["id"])
    ) == collect_rows(batch.dropna())


def test_large_batch_does_not_shuffle_full_table(spark, shuffled_by, monkeypatch):
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", 0)
    matched = relational.filter_by_batch_keys(
        spark.range(20_000), spark.range(0, 20_000, 20), ["id"]
    )
    assert shuffled_by(matched)[0] < 2000
    assert collect_column(matched, "id") == list(range(0, 20_000, 20))


@pytest.mark.parametrize("blocks", [1, 1000])
def test_large_merges_do_not_shuffle_full_table(
    spark, make_store, shuffled_by, monkeypatch, blocks
):
    monkeypatch.setattr(stores, "MAX_SMALL_MERGE_BYTES", 0)
    monkeypatch.setattr(relational, "MAX_FILTER_BLOCKS", blocks)
    table = schemas.Table("notes", ["id"], id="bigint", note="string")
    store = make_store()

    def make_notes(step, note):
        return spark.range(0, 9000, step).selectExpr(
            "nullif(id, 0) AS id", f"'{note}' AS note"
        )

    store.replace(table, make_notes(1, "first"))
    store.merge(table, make_notes(100, "second"))
    store.merge(table, make_notes(150, "third"), remove=expr("id % 900 = 0"))
    store.append(table, make_notes(900, "back").filter("id = 900"))
    expected = dict.fromkeys(range(9000), "first")
    for step, note in ((100, "second"), (150, "third"), (900, None)):
        expected |= dict.fromkeys(range(0, 9000, step), note)
    expected |= {0: "third", 900: "back"}

    stored = store.read(table).fillna(0)
    assert shuffled_by(stored)[0] < 1000
    assert collect_rows(stored, "id", "note") == [
        entry for entry in expected.items() if entry[1]
    ]


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_file_contents_are_never_sorted(
    spark, frame, plan_of, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", broadcast_rows)
    with configured(spark, LARGE_DATA_CONFIG):
        pending = pending_files(
            frame(schemas.INBOX_FILES, *[dict(file_name="a.ofx")] * 2)
        )
        assert not re.search(r"Sort\nInput.*content", plan_of(pending, "formatted"))
        assert collect_column(pending, "file_id") == [2]


def test_compare_exports_bounds_partition_size(
    spark, make_store, frame, plan_of, monkeypatch
):
    monkeypatch.setattr(relational, "MAX_TASK_ROWS", 50)
    first_export = make_store()
    second_export = make_store()
    balances = spark.range(1000).crossJoin(frame(schemas.BALANCES, {}).drop("id"))
    first_export.replace(schemas.BALANCES, balances)
    modified_id = expr("CASE id WHEN 0 THEN NULL WHEN 1 THEN 2 ELSE id END")
    second_export.replace(schemas.BALANCES, balances.withColumn("id", modified_id))

    comparison = migrate.compare_exports(first_export, second_export).filter(
        "table_name = 'balances'"
    )
    plan = plan_of(comparison)
    assert re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan) == ["20"]
    assert "Aggregate" not in plan.partition("Exchange hashpartitioning")[2]
    assert collect_rows(comparison, "row_count", "distinct_keys", "rows_changed") == [
        (1000, 998, 4)
    ]


def test_rows_are_ranked_across_partitions(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked = relational.with_global_row_number(
            spark.range(20_000), [desc("id")], "rank"
        )
    assert (
        len(ranked.inputFiles()) > 1 and ranked.filter("rank <> 19999 - id").isEmpty()
    )


def test_rule_join_splits_skewed_payee_partition(
    spark, frame, hot_transactions, plan_of
):
    rules = frame(schemas.CATEGORY_RULES, *[dict(payee="rent", category_id=104)] * 1000)
    with configured(spark, LARGE_DATA_CONFIG):
        lookups = frame(schemas.LOOKUPS, *LOOKUPS)
        report = spending.monthly_spending(hot_transactions, rules, lookups)
        total = report.agg(F.sum("amount"))
        assert total.collect()[0][0] == 10 * (125_000 + 25_000 * 1000)
        assert "skew=true" in plan_of(total)


def test_skew_join_matches_keys_of_different_integer_types(spark):
    int_keys = spark.range(3).selectExpr("INT(id) AS id")
    assert relational.skew_join(spark.range(5), int_keys, ["id"]).count() == 3


def test_first_per_key_applies_window_group_limit_before_shuffle(
    hot_transactions, plan_of
):
    plan = plan_of(relational.first_per_key(hot_transactions, ["owner_id"], ["id"]))
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


def test_identical_transfers_do_not_produce_cartesian_product(hot_transactions):
    pairs = anomalies.match_internal_transfers(hot_transactions)
    assert collect_rows(pairs, "expense_id", "income_id") == [(0, 3)]


def test_duplicate_plans_do_not_fan_out_payments(frame, hot_transactions):
    plans = frame(
        schemas.PLANS, *[dict(payee="rent", amount=10, start_date="2024-01-01")] * 5000
    )
    matched = recurring.match_plan_payments(plans, hot_transactions, TODAY)
    assert collect_rows(matched.groupBy("plan_id", "total_paid_amount").count()) == [
        (1, 250_000, 25_000)
    ]


def test_return_series_are_not_shuffled_once_per_pair(spark, shuffled_by, monkeypatch):
    monkeypatch.setattr(correlations, "BLOCK_SIZE", 2)
    series = np.random.default_rng(0).normal(size=(60, 10))
    series[0], series[1] = 0.1, 0.1 + series[1] * 1e-9
    return_rows = [
        (str(isin), day, float(value)) for (isin, day), value in np.ndenumerate(series)
    ]
    returns = spark.createDataFrame(
        return_rows, "isin string, day int, daily_return double"
    )
    returns = returns.withColumn("date", date_from_unix_date("day"))
    isin_pairs = [(str(a), str(b)) for b in range(60) for a in range(b)]
    pairs_df = spark.createDataFrame(isin_pairs, "isin_a string, isin_b string")

    correlations_df = correlations.correlate_pairs(pairs_df, returns)
    assert sum(shuffled_by(correlations_df)) < 2.2 * len(isin_pairs)
    actual = {
        (row.isin_a, row.isin_b): row.correlation for row in correlations_df.collect()
    }
    corr_matrix = np.corrcoef(series[1:])
    expected = {
        (a, b): corr_matrix[int(a) - 1, int(b) - 1] if a != "0" else None
        for a, b in isin_pairs
    }
    assert actual == pytest.approx(expected, abs=1e-9)


def test_ids_are_unique_and_do_not_depend_on_partitioning(spark):
    keys = spark.range(20_000).toDF("key")
    existing = spark.range(50)
    assigned = collect_rows(relational.assign_ids(keys, existing, ["key"]))
    assert assigned == collect_rows(
        relational.assign_ids(keys.repartition(3), existing, ["key"])
    )
    assert len({new_id for _, new_id in assigned if new_id >= 50}) == 20_000


@pytest.mark.parametrize(
    ("module", "limit", "value", "query"),
    [
        (spending, "MAX_COMPILED_PATTERNS", 2, "categorize_transactions"),
        (payees, "MAX_LISTED_PAYEES", 0, "clean_statement_payees"),
        (payees, "MAX_LISTED_PAYEES", 12, "reapply_payee_rules"),
        (relational, "MAX_BROADCAST_ROWS", 0, "redelivery_conflicts"),
        (relational, "MAX_BROADCAST_ROWS", 0, "planned_payment_history"),
        (relational, "MAX_TASK_ROWS", 2000, "portfolio_daily_valuation"),
        (performance, "TILE_SIZE", 2, "holding_correlations"),
        (correlations, "BLOCK_SIZE", 2, "holding_correlations"),
        (correlations, "MAX_BLOCK_CELLS", 100, "holding_correlations"),
        (correlations, "MAX_TILE_PAIRS", 1, "holding_correlations"),
        (anomalies, "MONEY_BAND", 3, "unusual_expenses"),
    ],
)
def test_results_match_reference_sql_above_size_thresholds(
    spark, odd_dir, monkeypatch, module, limit, value, query
):
    monkeypatch.setattr(module, limit, value)
    with configured(spark, LARGE_DATA_CONFIG):
        assert_same_table(
            QUERIES[query](spark, odd_dir).toArrow(), run_reference_sql(query, odd_dir)
        )


def test_containment_join_matches_brute_force_substring_search(spark):
    rng = random.Random(0)

    def generate_strings(length_limit):
        return {
            "".join(rng.choices("ab🎂", k=rng.randrange(length_limit)))
            for _ in range(150)
        }

    texts = generate_strings(30)
    needles = generate_strings(10)
    joined = relational.containment_join(
        spark.createDataFrame([(text,) for text in [*texts, None]], "text string"),
        spark.createDataFrame([(needle,) for needle in needles], "needle string"),
        "text",
        "needle",
    )
    expected = [
        (text, needle) for text in texts for needle in needles if needle in text
    ]
    assert collect_rows(joined, "text", "needle") == sorted(expected)


def test_greedy_matching_agrees_with_sequential_reference(spark):
    rng = random.Random(0)
    edges = [
        (priority, rng.randrange(25), rng.randrange(25)) for priority in range(120)
    ]
    expected = []
    for priority, name, isin in edges:
        if not any(name == edge[1] or isin == edge[2] for edge in expected):
            expected.append((priority, name, isin))
    edges_df = spark.createDataFrame(edges, "turn int, name int, isin int")
    matched = graph.greedy_matching(edges_df, "name", "isin", "turn")
    assert collect_rows(matched, *edges_df.columns) == expected


def test_greedy_matching_resolves_long_conflict_chain(spark):
    chain = spark.range(36).selectExpr(
        "id", "id DIV 2 AS name", "(id + 1) DIV 2 AS isin"
    )
    matched = graph.greedy_matching(chain, "name", "isin", "id")
    assert collect_column(matched, "id") == list(range(0, 36, 2))


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in range(100, 200)),
        *[(200, 201), (201, 202), (202, 200), (300, 300), (301, None)],
    ]
    components = graph.connected_components(
        spark.createDataFrame(edges, "node int, neighbour int")
    )
    assert collect_rows(components) == [
        (node, node // 100 * 100) for node in range(203) if node % 100
    ]


def test_median_bounds_across_histogram_bands(spark):
    rng = random.Random(0)
    groups = [
        sorted(rng.randrange(-20, 20) for _ in range(size)) for size in range(1, 40)
    ]
    values = [(key, value) for key, group in enumerate(groups) for value in group]
    histogram = (
        spark.createDataFrame(values, "key int, value int")
        .groupBy("key", "value")
        .count()
    )
    median_bounds = ranks.compute_median_bounds(
        histogram, ["key"], "value", band_width=7
    )
    assert collect_rows(median_bounds, "key", "lower", "upper") == [
        (key, group[(len(group) - 1) // 2], group[len(group) // 2])
        for key, group in enumerate(groups)
    ]
    assert collect_column(median_bounds, "total") == list(range(1, 40))
