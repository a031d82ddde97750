"""Track which inbox files are pending and the outcome of processing each one.

Files are never moved. Each delivery has its own row, and the ledger aggregates these into one
entry per household and file name, which takes the place of archive and error folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, max_by, struct

from ledgerflow.operators.loading import UNKNOWN_SECURITY
from ledgerflow.operators.relational import hint_hash_join

ARCHIVED = "archived"
FAILED = "failed"


def get_pending_files(files: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the files that are not yet archived, with their current ``attempt`` number.

    Deliveries are identified by id and name, so files can be skipped without reading them.
    """
    join_keys = ["file_id", "owner_id", "file_name"]
    prior_attempts = hint_hash_join(deliveries.select(*join_keys, "status", "attempt"))
    return (
        files.join(prior_attempts, join_keys, "left")
        .filter(f"status IS DISTINCT FROM '{ARCHIVED}'")
        .withColumn("attempt", expr("1 + coalesce(attempt, INT(retried))"))
        .drop("status")
    )


def compute_file_outcomes(
    statements: DataFrame, exports: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Return the status and failure reason of each validated file.

    A file fails on its first rule violation, or if it has ``rejected`` operations.
    """
    file_cols = ["file_id", "owner_id", "file_name", "kind", "digest"]
    validation_cols = [*file_cols, "attempt", "get(violations, 0).rule AS broken_rule"]
    validated = statements.selectExpr(*validation_cols).unionByName(
        exports.selectExpr(*validation_cols)
    )
    rejected_files = rejected.selectExpr(
        "file_id", f"'{UNKNOWN_SECURITY}' AS rejection"
    ).distinct()
    return (
        validated.join(rejected_files, "file_id", "left")
        .withColumn("reason", coalesce("broken_rule", "rejection"))
        .selectExpr(
            *file_cols,
            f"IF(reason IS NULL, '{ARCHIVED}', '{FAILED}') AS status",
            "reason",
            "attempt",
        )
    )


def build_ledger_entries(deliveries: DataFrame) -> DataFrame:
    """Return the latest processed delivery and overall totals per household and file name.

    An entry is ``corrected`` if it is archived after an earlier delivery failed validation.
    """
    delivery = struct("file_id", "kind", "digest", "status", "reason", "attempt", "run")
    return (
        deliveries.filter("status IS NOT NULL")
        .groupBy("owner_id", "file_name")
        .agg(
            max_by(delivery, "file_id").alias("latest"),
            expr("count(*) AS deliveries"),
            expr(f"count_if(reason <> '{UNKNOWN_SECURITY}') AS broken"),
            expr("sum(attempt) AS attempts"),
        )
        .selectExpr(
            "*", "latest.*", f"latest.status = '{ARCHIVED}' AND broken > 0 AS corrected"
        )
    )


def summarize_run(outcomes: DataFrame) -> DataFrame:
    """Count a run's total, retried, succeeded, failed and recovered files by household and kind."""
    return outcomes.groupBy("run", "owner_id", "kind").agg(
        expr("count(*) AS files"),
        expr("count_if(attempt > 1) AS retried"),
        expr(f"count_if(status = '{ARCHIVED}') AS succeeded"),
        expr(f"count_if(status = '{FAILED}') AS failed"),
        expr(f"count_if(attempt > 1 AND status = '{ARCHIVED}') AS recovered"),
    )
