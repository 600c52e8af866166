"""Subscription-revenue analytics on Spark: from messy billing exports to tested marts and metrics."""

from subtally.models.graph import Models
from subtally.session import build_session
from subtally.sources.tables import Table

__all__ = ["Models", "Table", "build_session"]
