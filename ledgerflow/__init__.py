"""Household finances on Spark: statement ingestion, spending, loans, portfolios and net worth."""

from ledgerflow.session import build_session
from ledgerflow.sources.store import Store

__all__ = ["Store", "build_session"]
