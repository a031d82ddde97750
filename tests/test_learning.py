"""Tests for the ML models, including evaluation on held-out data."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from ledgerflow import Store, schemas
from ledgerflow.jobs import learning as learning_jobs
from ledgerflow.learning import segments
from ledgerflow.learning.forecast import forecast_spending
from ledgerflow.learning.memos import suggest_patterns
from ledgerflow.operators.spending import compute_pattern_coverage
from ledgerflow.plans import learning
from ledgerflow.plans.sql import build_duckdb_sql
from tests.builders import CARD, CASH, FOOD, LOOKUPS, TRAVEL, day
from tests.compare import collect_column, connect_duckdb, collect_rows

CUTOFF = day("2025-01-01")


def test_category_model_beats_most_frequent_tag_baseline_on_holdout(spark, large_dir):
    conn = connect_duckdb(large_dir)
    conn.register("predictions", learning.predict_category(spark, large_dir).toArrow())
    scores = conn.sql("""
        WITH training AS (
            SELECT clean_payee, user_tag_category_id AS tag, count(*) AS uses FROM bank_transactions
            WHERE tag IS NOT NULL AND date < DATE '2025-01-01' GROUP BY ALL),
        commonest AS (
            SELECT clean_payee, first(tag ORDER BY uses DESC, tag) AS tag FROM training GROUP BY 1),
        overall AS (SELECT tag, sum(uses) AS uses FROM training GROUP BY tag),
        scored AS (
            SELECT tag IS NULL AND clean_payee IS NOT NULL AS unseen, confidence,
                (predicted_category_id = t.user_tag_category_id)::INT
                - (coalesce(tag, (SELECT arg_max(tag, uses) FROM overall))
                    = t.user_tag_category_id)::INT AS gain
            FROM predictions JOIN bank_transactions t ON id = transaction_id
            LEFT JOIN commonest USING (clean_payee)
            WHERE predicted_category_id IN (SELECT tag FROM overall) AND confidence BETWEEN 0 AND 1)
        SELECT avg(gain), avg(gain) FILTER (unseen),
            count(*) + (SELECT sum(uses) FROM training) - (SELECT count(*) FROM bank_transactions)
        FROM scored""")
    ((overall_gain, gain_on_new_payees, missing_rows),) = scores.fetchall()
    assert overall_gain > 0 and gain_on_new_payees > 0.3 and missing_rows == 0


def test_saved_model_scores_new_transactions_and_ignores_tags_after_cutoff(
    make_store, frame
):
    examples = [
        dict(clean_payee="BOULANGERIE ZED", user_tag_category_id=FOOD),
        dict(clean_payee="TRAIN NORD", user_tag_category_id=TRAVEL, amount=90),
        dict(memo=None, user_tag_category_id=TRAVEL, amount=0),
        *[dict(clean_payee="BOULANGERIE ZED", user_tag_category_id=7, date=CUTOFF)] * 3,
        dict(clean_payee="TRAIN NORD", user_tag_category_id=TRAVEL, date=CUTOFF),
    ]
    store = make_store({schemas.TRANSACTIONS: examples})
    predictions = learning_jobs.train_category_model(store, CUTOFF)
    assert collect_column(predictions, "predicted_category_id") == [
        FOOD,
        FOOD,
        FOOD,
        TRAVEL,
    ]
    assert collect_rows(
        store.read(learning_jobs.CATEGORY_MODEL), "tagged", "accuracy"
    ) == [(4, 0.25)]

    new_transactions = frame(
        schemas.TRANSACTIONS,
        dict(clean_payee="Boulangerie 🎂"),
        dict(payee="train sud", amount=80),
    )
    scored = learning_jobs.load_latest_category_model(store).predict(new_transactions)
    assert collect_rows(scored, "transaction_id", "predicted_category_id") == [
        (1, FOOD),
        (2, TRAVEL),
    ]


@pytest.mark.parametrize(("tag", "confidence"), [(None, None), (FOOD, 1)])
def test_training_handles_zero_or_one_category(make_store, tag, confidence):
    store = make_store({schemas.TRANSACTIONS: [dict(user_tag_category_id=tag), {}]})
    predictions = learning_jobs.train_category_model(store, CUTOFF)
    assert set(collect_rows(predictions, "predicted_category_id", "confidence")) == {
        (tag, confidence)
    }


def test_forecast_beats_last_month_baseline(spark, large_dir):
    store = Store.open(spark, large_dir).working_copy()
    forecasts = learning_jobs.backtest_forecast(store, CUTOFF)
    errors = store.read(learning_jobs.FORECAST_ERRORS).first()
    assert errors.forecast_error < 0.9 * errors.baseline_error

    expected = connect_duckdb(large_dir).sql("""
        SELECT owner_id, strftime(last_day(make_date(2025, month, 1)), '%Y-%m-%d'),
            coalesce(sum(amount) FILTER (year(date) = 2025 AND month(date) = month), 0)::DOUBLE,
            coalesce(sum(amount) FILTER (last_day(date) = DATE '2024-12-31'), 0)::DOUBLE
        FROM (SELECT *, unnest([1, 2, 3]) AS month FROM bank_transactions)
        WHERE is_expense AND NOT user_ignore_transaction
        GROUP BY ALL HAVING min(date) < DATE '2025-01-01' ORDER BY ALL""")
    assert collect_rows(forecasts.drop("forecast")) == expected.fetchall()

    history = store.read(schemas.TRANSACTIONS).where(col("date") < CUTOFF)
    columns = ("owner_id", "month_last_day", "forecast")
    assert collect_rows(forecast_spending(history, CUTOFF), *columns) == collect_rows(
        forecasts, *columns
    )


def test_forecast_handles_short_and_edge_case_histories(frame):
    transactions = frame(
        schemas.TRANSACTIONS,
        dict(owner_id=1, date="2024-12-31", amount=40),
        dict(owner_id=2, date="2001-01-01"),
        dict(owner_id=3, date="2024-12-01", amount=-5),
        dict(owner_id=4, date=CUTOFF),
    )
    forecasts = collect_rows(
        forecast_spending(transactions, CUTOFF), "owner_id", "forecast"
    )
    assert forecasts == [(1, 40)] * 3 + [(2, 0)] * 3 + [(3, 0)] * 3


def test_forecast_is_stable_when_a_household_is_added(frame):
    months = [
        f"{year}-{month:02d}-15" for year in (2023, 2024) for month in range(1, 13)
    ]
    history = [
        dict(date=date, amount=200 if date == "2024-01-15" else 100) for date in months
    ]

    def forecast_january(num_households):
        expenses = [
            dict(row, owner_id=owner)
            for owner in range(num_households)
            for row in history
        ]
        forecasts = forecast_spending(frame(schemas.TRANSACTIONS, *expenses), CUTOFF)
        return max(collect_column(forecasts, "forecast"))

    assert (
        100 < forecast_january(29) < forecast_january(30) < 1.01 * forecast_january(29)
    )


def k_means_cost(points, seed):
    centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
    for _ in range(100):
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        labels = squared_distances.argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return squared_distances.min(axis=1).sum()


def test_segmentation_cost_is_close_to_k_means_with_restarts(spark, large_dir):
    totals = connect_duckdb(large_dir).sql(
        f"""
        SELECT owner_id, coalesce(parent_category_id, 0) AS category, sum(amount)::DOUBLE AS spent
        FROM ({build_duckdb_sql("monthly_spending_report")}) WHERE is_expense GROUP BY ALL"""
    )
    spending = (
        totals.df()
        .pivot(index="owner_id", columns="category", values="spent")
        .fillna(0)
    )
    spending = spending[spending.sum(axis=1) > 0]
    profiles = spending.div(spending.sum(axis=1), axis=0)

    segmented = learning.household_segments(spark, large_dir)
    actual = segmented.toPandas().set_index("owner_id").sort_index()
    assert list(actual.index) == list(profiles.index)
    assert list(actual.segment.unique()) == [1, 2, 3, 4, 5]
    centroids = profiles.groupby(actual.segment).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert np.allclose(
        actual.distance, distances[np.arange(len(actual)), actual.segment - 1]
    )
    assert np.mean(distances.argmin(axis=1) + 1 == actual.segment) >= 0.99
    best_cost = min(k_means_cost(profiles.to_numpy(), seed) for seed in range(10))
    assert (actual.distance**2).sum() <= 1.05 * best_cost


@pytest.mark.parametrize(
    ("memos", "expected"),
    [
        ([], []),
        (["CARTE X"] * 2, [1, 1]),
        (["RETRAIT", "CARTE X", "RETRAIT"], [1, 2, 1]),
    ],
)
def test_segment_count_is_capped_at_distinct_profile_count(make_store, memos, expected):
    expenses = [
        dict(owner_id=n, amount=n, memo=memo) for n, memo in enumerate(memos, start=1)
    ]
    zero_expense = dict(owner_id=9, amount=0)
    store = make_store(
        {schemas.LOOKUPS: LOOKUPS, schemas.TRANSACTIONS: [*expenses, zero_expense]}
    )
    actual = collect_rows(
        learning_jobs.build_segments(store), "owner_id", "segment", "distance"
    )
    assert actual == [(n, segment, 0) for n, segment in enumerate(expected, start=1)]
    sizes = set(
        collect_rows(
            store.read(learning_jobs.SEGMENT_PROFILES), "segment", "households"
        )
    )
    assert sizes == {(segment, expected.count(segment)) for segment in expected}


def test_empty_k_means_clusters_are_reinitialized(spark, monkeypatch):
    original_fit = segments._fit
    monkeypatch.setattr(segments, "STARTS", 1)
    monkeypatch.setattr(
        segments, "_fit", lambda points, count, seed: original_fit(points, 2, seed)
    )
    profiles = spark.range(6).selectExpr(
        "id AS owner_id", "array(id * id / 25) AS profile"
    )
    assert set(collect_column(segments.segment_households(profiles, 4), "segment")) == {
        1,
        2,
        3,
        4,
    }


def test_suggested_patterns_generalize_numbers_and_cover_all_unmatched_memos(frame):
    transactions = frame(
        schemas.TRANSACTIONS,
        dict(clean_payee="SHOP", memo="CARTE 1 X"),
        dict(clean_payee="BANK", memo="RETRAIT"),
        *(dict(clean_payee="shop", memo=f"Achat_web {n}/03") for n in range(3)),
        *(dict(clean_payee="SHOP", memo=f"Achat_web {n} bis") for n in range(3)),
        *(dict(clean_payee="BANK", memo="Espèces") for _ in range(3)),
        *(dict(clean_payee="SHOP", memo=f"CARTE{n}") for n in range(3)),
        *(
            dict(clean_payee="SHOP", memo=memo)
            for memo in ("1", "2", "3", "RARE", None)
        ),
        dict(clean_payee="STRANGER", memo="Don"),
    )
    suggestions = suggest_patterns(transactions, frame(schemas.LOOKUPS, *LOOKUPS))
    assert collect_rows(
        suggestions, "pattern", "transactions", "payment_method_id", "overlaps"
    ) == [
        *((memo, 1, CARD, False) for memo in "123"),
        (r"achat\_web %", 3, CARD, False),
        (r"achat\_web % bis", 3, CARD, True),
        ("carte%", 3, CARD, True),
        ("don", 1, None, False),
        ("especes", 3, CASH, False),
        ("rare", 1, CARD, False),
    ]


def test_held_out_patterns_are_recovered_with_accurate_coverage_counts(
    spark, medium_dir
):
    store = Store.open(spark, medium_dir)
    transactions = store.read(schemas.TRANSACTIONS)
    empty_rules = store.read(schemas.PLANS).limit(0)
    remaining_patterns = expr(
        "array_except(memo_patterns, array('CB %', 'Prélèvement%'))"
    )
    lookups = store.read(schemas.LOOKUPS).withColumn(
        "memo_patterns", remaining_patterns
    )
    suggestions = (
        suggest_patterns(transactions, lookups).where("NOT overlaps").checkpoint()
    )
    methods = dict(collect_rows(suggestions, "pattern", "payment_method"))
    assert (methods["cb achat"], methods["prelevement europeen %"]) == (
        "CARTE",
        "PRELEVEMENT",
    )

    def sum_coverage(lookups_df):
        coverage = compute_pattern_coverage(transactions, empty_rules, lookups_df)
        return coverage.groupBy().sum("dropped", "multiplied")

    suggested_lookups = suggestions.selectExpr(
        "payment_method_id AS id",
        "'payment_method' AS kind",
        "array(pattern) AS memo_patterns",
    )
    dropped, multiplied = sum_coverage(lookups).first()
    newly_matched = sum(collect_column(suggestions, "transactions"))
    extended_lookups = lookups.unionByName(suggested_lookups, allowMissingColumns=True)
    assert tuple(sum_coverage(extended_lookups).first()) == (
        dropped - newly_matched,
        multiplied,
    )
