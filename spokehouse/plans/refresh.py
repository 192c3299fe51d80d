"""End-to-end jobs: the lake refresh from dropped files and the full warehouse rebuild."""

from __future__ import annotations

import datetime
from functools import partial

from spokehouse.operators.lexicon import Lexicon
from spokehouse.operators.routing import DEFAULT_RULES, FileRules
from spokehouse.plans.lake_facts import load_staged_summaries
from spokehouse.plans.phases import Phases, run_phases
from spokehouse.plans.raw_zone import DropSource, land_files
from spokehouse.plans.sales_star import sales_phases
from spokehouse.plans.setup import reset_warehouse
from spokehouse.plans.summaries import summarise_files
from spokehouse.sources.order_system import Source
from spokehouse.warehouse import Warehouse


def analyse_landed_files(
    warehouse: Warehouse,
    lexicon: Lexicon,
    run_date: datetime.date,
    rules: FileRules = DEFAULT_RULES,
) -> None:
    """Rebuild the three staged summaries from the files in the raw zone."""
    summarise_files(warehouse, warehouse.raw_files().read(), lexicon, run_date, rules)


def refresh_lake(
    warehouse: Warehouse,
    drop: DropSource,
    lexicon: Lexicon,
    run_date: datetime.date,
    rules: FileRules = DEFAULT_RULES,
) -> None:
    """Ingest dropped files into the raw zone, summarise them and load the three lake fact tables.

    Each phase reads only the persisted output of the previous phase, so an interrupted run can
    resume from there. The sales tables and the sentiment facts for other run dates are unchanged.
    """
    run_phases(warehouse.spark, _lake_phases(warehouse, drop, lexicon, run_date, rules))


def rebuild_warehouse(
    warehouse: Warehouse,
    source: Source,
    drop: DropSource,
    lexicon: Lexicon,
    run_date: datetime.date,
    rules: FileRules = DEFAULT_RULES,
    one_vendor: bool = False,
) -> None:
    """Truncate the warehouse and reload it from the order database and the dropped files.

    The sales and lake pipelines share only the date dimension, so they run concurrently.
    """
    run_phases(
        warehouse.spark, {"empty the warehouse": lambda: reset_warehouse(warehouse)}
    )
    run_phases(
        warehouse.spark,
        sales_phases(warehouse, source, one_vendor),
        _lake_phases(warehouse, drop, lexicon, run_date, rules),
    )


def _lake_phases(
    warehouse: Warehouse,
    drop: DropSource,
    lexicon: Lexicon,
    run_date: datetime.date,
    rules: FileRules,
) -> Phases:
    summarise = partial(analyse_landed_files, warehouse, lexicon, run_date, rules)
    return {
        "land the dropped files": lambda: land_files(warehouse, drop, rules),
        "summarise the landed files": summarise,
        "load the staged summaries": lambda: load_staged_summaries(warehouse),
    }
