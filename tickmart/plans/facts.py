"""Build fact table inserts and upserts from a feed, and remap facts between company versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.operators.joins import skew_aware_join
from tickmart.operators.selection import first_per_key, last_per_key
from tickmart.plans.star import with_current_key
from tickmart.schema import FACT_GRAIN, FactTable


def select_new_facts(
    valid_lines: DataFrame,
    existing_facts: DataFrame,
    order_by: Sequence[str] = ("line_id",),
) -> DataFrame:
    """Return the first line, by ``order_by``, for each date and company not already in ``existing_facts``.

    Lines are deduplicated before the join, so a heavily duplicated ticker contributes only one row per date to it.
    """
    return first_per_key(valid_lines, FACT_GRAIN, *order_by).join(
        existing_facts.select(*FACT_GRAIN), FACT_GRAIN, "left_anti"
    )


def build_upserts(
    valid_lines: DataFrame, existing_facts: DataFrame, table: FactTable
) -> DataFrame:
    """Return the last line for each date and company if it is new or differs from the existing row.

    ``action`` is ``inserted`` or ``updated``. Updates include the existing row's key, and its
    previous measures in the ``old`` struct.
    """
    measures_sql = f"struct({', '.join(table.measures)})"
    existing_measures = existing_facts.selectExpr(
        *FACT_GRAIN, table.key, f"{measures_sql} AS old"
    )
    return (
        last_per_key(valid_lines, FACT_GRAIN, "line_id")
        .join(existing_measures, FACT_GRAIN, "left")
        .filter(f"NOT old <=> {measures_sql}")
        .selectExpr("*", "if(old IS NULL, 'inserted', 'updated') AS action")
    )


def follow_versions(
    facts: DataFrame, companies: DataFrame, table: FactTable
) -> DataFrame:
    """Remap facts to their ticker's current company key and deduplicate by ticker and date.

    A company change leaves older facts under the expired key, where reports miss them, and reloading
    them would create duplicates. The row loaded first is kept; ``old_company_key`` is its previous
    key, and ``copies`` is the number of rows for that ticker and date before deduplication.
    """
    passthrough_columns = [
        column for column in facts.columns if column not in (table.key, *FACT_GRAIN)
    ]
    deduplicated = (
        with_current_key(facts, companies)
        .groupBy("ticker", "date_key")
        .agg(
            F.expr(f"min({table.key}) AS {table.key}"),
            F.expr(f"min_by(current_key, {table.key}) AS company_key"),
            F.expr(f"min_by(company_key, {table.key}) AS old_company_key"),
            F.expr("count(*) AS copies"),
            *[
                F.expr(f"min_by({column}, {table.key}) AS {column}")
                for column in passthrough_columns
            ],
        )
    )
    return deduplicated.selectExpr(*facts.columns, "old_company_key", "copies")


def remap_to_survivor_keys(
    facts: DataFrame, key_mapping: DataFrame, table: FactTable
) -> DataFrame:
    """Replace each dropped company key with its ``survivor_key``, keeping the first fact per date and company."""
    with_survivor_key = skew_aware_join(facts, key_mapping, ["company_key"], table.key)
    remapped = with_survivor_key.withColumn(
        "company_key", F.coalesce("survivor_key", "company_key")
    ).drop("survivor_key")
    return first_per_key(remapped, FACT_GRAIN, table.key)
