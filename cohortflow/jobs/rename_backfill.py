"""Backfill historical data with current campaign names."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cohortflow.jobs.run import Run
from cohortflow.operators.campaigns import (
    resolve_rename_chains,
    merge_duplicate_rows,
    with_final_names,
)
from cohortflow.session import run_concurrently
from cohortflow.sources.warehouse import FACT_TABLES

# Columns to sum when renaming produces duplicate keys. Spending rows keep their campaign ids and are never merged.
SUM_COLUMNS_BY_TABLE = {
    "installs": ["installs"],
    "revenue": ["occurrences", "revenue"],
    "spending": [],
}


def backfill_campaign_names(
    run: Run, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write each table with final campaign names to ``<name>_renamed`` and return the results by table name.

    The loaded tables are left unchanged because their keys must keep matching the vendor data.
    """
    rename_chains = resolve_rename_chains(run.read("campaign_aliases"))

    def backfill_table(name: str) -> DataFrame:
        renamed = with_final_names(tables[name], rename_chains)
        unmerged = renamed.withColumn("merged_rows", lit(1).cast("bigint"))
        table = run.warehouse.by_month(
            f"{name}_renamed", unmerged.schema, FACT_TABLES[name].date_column
        )
        table.overwrite(
            merge_duplicate_rows(renamed, SUM_COLUMNS_BY_TABLE[name])
            if SUM_COLUMNS_BY_TABLE[name]
            else unmerged
        )
        return table.read()

    return dict(
        zip(
            tables,
            run_concurrently(
                run.spark, *(partial(backfill_table, name) for name in tables)
            ),
        )
    )
