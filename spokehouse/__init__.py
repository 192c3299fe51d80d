"""Spokehouse uses Spark to load drop-folder files and an order database into a star schema."""

from spokehouse.session import build_session
from spokehouse.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
