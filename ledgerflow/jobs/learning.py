"""Jobs that train models on a store and persist their outputs and evaluation metrics."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from ledgerflow import schemas
from ledgerflow.learning.categories import TAG_COLUMN, CategoryModel, accuracy
from ledgerflow.learning.forecast import forecast_errors, forecast_spending
from ledgerflow.learning.segments import (
    describe_segments,
    segment_households,
    build_spending_profiles,
)
from ledgerflow.operators.spending import monthly_spending
from ledgerflow.schemas import Table
from ledgerflow.sources.store import Store

CATEGORY_MODEL = Table(
    "category_model",
    ["path"],
    path="string",
    cutoff="date",
    tagged="bigint",
    accuracy="double",
)
FORECAST_ERRORS = Table(
    "forecast_errors",
    ["first_month"],
    first_month="date",
    forecast_error="double",
    baseline_error="double",
)
SEGMENT_PROFILES = Table(
    "segment_profiles",
    ["segment", "parent_category_id"],
    segment="int",
    parent_category_id="bigint",
    households="bigint",
    share="double",
)


def train_category_model(store: Store, cutoff: date) -> DataFrame:
    """Train on tagged transactions before ``cutoff`` and return predictions for all other rows.

    Writes the model path and its accuracy on the held-out tagged rows to ``category_model``.
    """
    transactions = store.read(schemas.TRANSACTIONS)
    is_training_row = isnotnull(TAG_COLUMN) & (col("date") < cutoff)
    path = f"{store.path}/models/categories-{uuid.uuid4().hex[:8]}"
    model = CategoryModel.train(transactions.filter(is_training_row), path)
    predictions = model.predict(transactions.filter(~is_training_row))
    metadata = {"path": lit(path), "cutoff": lit(cutoff)}
    store.replace(CATEGORY_MODEL, accuracy(predictions).withColumns(metadata))
    return predictions


def load_latest_category_model(store: Store) -> CategoryModel:
    """Load the model from the last successful :func:`train_category_model` run."""
    latest = store.read(CATEGORY_MODEL).first()
    if latest is None:
        raise LookupError(f"no category model has been trained in {store.path}")
    return CategoryModel.load(store.spark, latest.path)


def backtest_forecast(store: Store, first_month: date) -> DataFrame:
    """Forecast the quarter starting at ``first_month`` and record forecast and baseline errors."""
    forecasts = forecast_spending(store.read(schemas.TRANSACTIONS), first_month)
    errors = forecast_errors(forecasts).withColumn("first_month", lit(first_month))
    store.merge(FORECAST_ERRORS, errors)
    return forecasts


def build_segments(store: Store, num_segments: int = 5) -> DataFrame:
    """Assign each household to a segment, and write each segment's mean profile and size."""
    tables = schemas.TRANSACTIONS, schemas.CATEGORY_RULES, schemas.LOOKUPS
    profiles = build_spending_profiles(monthly_spending(*map(store.read, tables)))
    segmented = segment_households(profiles, num_segments)
    store.replace(SEGMENT_PROFILES, describe_segments(segmented))
    return segmented.select("owner_id", "spending", "segment", "distance")
