"""Structured Streaming jobs. Each takes a warehouse and a streaming DataFrame and starts a query.

Results are independent of micro-batch boundaries, arrival order and restarts. Append-only tables
are partitioned by micro-batch ID (``portion``), so a retried batch overwrites its own partition.
In the other tables, the data affected by a batch is rewritten with deterministic values, so
retries are idempotent.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct, year
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.dates import year_start_date
from starloom.model import schema
from starloom.model.costs import reports_with_digest, total_revenue, parse_reports
from starloom.model.dimensions import members
from starloom.model.facts import keyed_report_facts
from starloom.model.schema import HOSPITAL, OCCUPATION
from starloom.operators.dedup import first_per_key
from starloom.operators.history import build_history_from_observations
from starloom.operators.joins import semi_join
from starloom.operators.ordering import get_max_key, add_row_numbers
from starloom.plans.extract import EXTRACTED_ROWS, REJECTED_FILES, scan_feed
from starloom.session import checkpoint, run_concurrently
from starloom.sources.tables import Table, TableSource
from starloom.sources.warehouse import Warehouse
from starloom.streaming.runtime import (
    with_hash_buckets,
    get_affected_buckets,
    deduplicate_stream,
    start,
    upsert,
)


def _to_streaming_table(table: Table) -> Table:
    with_batch_id = table.with_columns(portion="bigint")
    return replace(with_batch_id, name=f"streamed_{table.name}", partition_by="portion")


def _get_column_types(table: Table, *names: str) -> dict[str, str]:
    return {name: table.columns[name] for name in names}


STREAMED_ROW_TABLES = {
    feed: _to_streaming_table(table) for feed, table in EXTRACTED_ROWS.items()
}
STREAMED_REJECT_TABLES = {
    feed: _to_streaming_table(table) for feed, table in REJECTED_FILES.items()
}
STREAMED_COST_FACTS = _to_streaming_table(schema.with_lineage_column(schema.COST_FACTS))
COST_TOTALS = Table(
    "cost_totals",
    {"state_code": "string", "cal_year": "int", "reports": "bigint"}
    | schema.columns_of_type("double", ["total_costs", "total_revenue"]),
)
YEARLY_HOSPITAL_NAMES = Table(
    "yearly_hospital_names",
    _get_column_types(
        schema.COST_STAGING, "provider_ccn", "batch_year", "hospital_name", "src_seq"
    ),
)
HOSPITAL_NAME_HISTORY = Table(
    "hospital_name_history",
    {
        name: dtype
        for name, dtype in schema.HOSPITAL_INFO.columns.items()
        if name != "hospital_id"
    },
)
LATEST_OCCUPATION_FIXES = Table(
    "latest_occupation_fixes",
    _get_column_types(
        schema.OCCUPATION_FIXES, *OCCUPATION.key, "fix_id", "industry_group"
    )
    | {"fixes": "bigint"},
)


def ingest_files(
    warehouse: Warehouse, files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each input file's complete rows to its feed's table and record rejected files."""

    def write_batch(batch_df: DataFrame, portion: int) -> None:
        def write_feed(feed: str) -> None:
            scan = scan_feed(batch_df, feed).computed_once(checkpoint)
            _append_batch_idempotently(
                warehouse, STREAMED_ROW_TABLES[feed], scan.complete_rows(), portion
            )
            _append_batch_idempotently(
                warehouse, STREAMED_REJECT_TABLES[feed], scan.rejected_files(), portion
            )

        run_concurrently(
            warehouse.spark, (partial(write_feed, feed) for feed in STREAMED_ROW_TABLES)
        )

    tables = [*STREAMED_ROW_TABLES.values(), *STREAMED_REJECT_TABLES.values()]
    return start(warehouse, "ingest_files", files, write_batch, tables, every=every)


def total_costs(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate raw cost reports and maintain running totals per state and year.

    Duplicates can arrive arbitrarily late, so the deduplication state covers every report, but
    stores only its digest.
    """
    reports = reports_with_digest(raw).select(
        "digest",
        "state_code",
        year("fiscal_year_begin_date").alias("cal_year"),
        "total_costs",
        total_revenue().alias("total_revenue"),
    )
    sums = (F.sum(name).alias(name) for name in ("total_costs", "total_revenue"))
    totals = (
        deduplicate_stream(reports, "digest")
        .groupBy("state_code", "cal_year")
        .agg(count("*").alias("reports"), *sums)
    )

    def write_batch(all_totals: DataFrame, _: int) -> None:
        warehouse.replace(COST_TOTALS, all_totals)
        warehouse.prune(COST_TOTALS)

    return start(
        warehouse, "total_costs", totals, write_batch, [COST_TOTALS], "complete", every
    )


def track_hospital_names(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each provider's SCD Type 2 name history from raw reports, including late arrivals.

    An intermediate table holds the first name per provider and batch year. The history of each
    provider in a micro-batch is rebuilt from it, which can split or merge versions or change their
    effective dates.
    """

    def write_batch(reports: DataFrame, _: int) -> None:
        incoming = checkpoint(members(HOSPITAL, reports))
        bucket_rows = warehouse.read(
            YEARLY_HOSPITAL_NAMES,
            get_affected_buckets(warehouse, YEARLY_HOSPITAL_NAMES, incoming),
        )
        existing = semi_join(bucket_rows, incoming, HOSPITAL.key)
        names = checkpoint(
            first_per_key(
                existing.unionByName(incoming), [*HOSPITAL.key, "batch_year"], "src_seq"
            )
        )
        observations = names.withColumn("effective_date", year_start_date("batch_year"))
        history = build_history_from_observations(HOSPITAL, observations)
        run_concurrently(
            warehouse.spark,
            [
                partial(upsert, warehouse, YEARLY_HOSPITAL_NAMES, names, HOSPITAL.key),
                partial(
                    upsert, warehouse, HOSPITAL_NAME_HISTORY, history, HOSPITAL.key
                ),
            ],
        )

    stream = parse_reports(raw).select(*YEARLY_HOSPITAL_NAMES.columns)
    tables = [
        with_hash_buckets(t, HOSPITAL.key, warehouse.spark)
        for t in (YEARLY_HOSPITAL_NAMES, HOSPITAL_NAME_HISTORY)
    ]
    return start(
        warehouse, "track_hospital_names", stream, write_batch, tables, every=every
    )


def track_occupation_fixes(
    warehouse: Warehouse, fixes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the most recently entered fix and the distinct fix count for each occupation."""
    latest = F.max(struct("entered_at", "fix_id", "industry_group"))
    latest_fixes = (
        deduplicate_stream(fixes, "fix_id")
        .groupBy(*OCCUPATION.key)
        .agg(latest.alias("latest"), count("*").alias("fixes"))
        .select(*OCCUPATION.key, "latest.fix_id", "latest.industry_group", "fixes")
    )

    def write_batch(updates: DataFrame, _: int) -> None:
        upsert(warehouse, LATEST_OCCUPATION_FIXES, checkpoint(updates), OCCUPATION.key)

    tables = [
        with_hash_buckets(LATEST_OCCUPATION_FIXES, OCCUPATION.key, warehouse.spark)
    ]
    return start(
        warehouse,
        "track_occupation_fixes",
        latest_fixes,
        write_batch,
        tables,
        "update",
        every,
    )


def append_cost_facts(
    warehouse: Warehouse,
    staging: DataFrame,
    every: str | None = None,
    star: TableSource | None = None,
) -> StreamingQuery:
    """Append a fact row with dimension keys and a gapless sequential ID for each staged report.

    Each micro-batch looks up the current dimensions in ``star``, which defaults to the warehouse.
    IDs are assigned in ``src_seq`` order within a batch, so a retried batch produces the same IDs.
    """

    def write_batch(batch_df: DataFrame, portion: int) -> None:
        prior_batches = (
            warehouse.read(STREAMED_COST_FACTS, [n]) for n in reversed(range(portion))
        )
        last_id = next(
            (get_max_key(df, "fact_id") for df in prior_batches if df.inputFiles()), 0
        )
        numbered = add_row_numbers(batch_df, "fact_id", ["src_seq"], after=last_id)
        facts = keyed_report_facts(numbered, star or warehouse)
        _append_batch_idempotently(warehouse, STREAMED_COST_FACTS, facts, portion)

    return start(
        warehouse,
        "append_cost_facts",
        staging,
        write_batch,
        [STREAMED_COST_FACTS],
        every=every,
    )


def _append_batch_idempotently(
    warehouse: Warehouse, table: Table, df: DataFrame, portion: int
) -> None:
    """Overwrite a micro-batch's partition. Batch 0 also clears data left by an invalidated run."""
    write = warehouse.replace_partitions if portion else warehouse.replace
    write(table, df.withColumn("portion", lit(portion)))
