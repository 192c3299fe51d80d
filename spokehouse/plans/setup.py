"""Create and reset a warehouse."""

from __future__ import annotations

from spokehouse.plans.loading import seed_categories
from spokehouse.schemas import STAR_TABLES
from spokehouse.session import run_concurrently
from spokehouse.warehouse import Warehouse


def create_warehouse(warehouse: Warehouse) -> None:
    """Create missing star schema tables and seed the categories, preserving existing rows."""
    missing_tables = [
        table for table in map(warehouse.table, STAR_TABLES) if not table.exists()
    ]
    run_concurrently(warehouse.spark, *(table.clear for table in missing_tables))
    seed_categories(warehouse)


def reset_warehouse(warehouse: Warehouse) -> None:
    """Truncate all batch tables, preserving their schemas, and reseed the categories.

    Missing star schema tables are created. Tables maintained by streaming jobs are unchanged.
    """
    run_concurrently(
        warehouse.spark, *(table.clear for table in warehouse.batch_tables())
    )
    seed_categories(warehouse)
