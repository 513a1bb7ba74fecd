"""Load the attribution vendor's raw responses: one JSON file per page, with dotted field names.

Files are named by fetch time and page, and partitioned by the requested record type. Other folders, such as
one per network, only prevent file name collisions::

    landed=2017-03-01/record_type=install/network=Adlark/20170301T050000_0.json
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cohortflow.feeds import attribution
from cohortflow.jobs.intake import (
    UNDATED_ROWS,
    process_new_files,
    record_findings,
    record_suspects,
)
from cohortflow.jobs.run import Run
from cohortflow.schemas import (
    ATTRIBUTION,
    ATTRIBUTION_KEY,
    INT,
    TIMESTAMP_NTZ,
    make_struct,
)
from cohortflow.session import ScratchDir, run_concurrently
from cohortflow.sources import sinks
from cohortflow.sources.deliveries import ResponseFiles
from cohortflow.sources.table import DatePartitionedTable

TABLE_NAME = "attribution_responses"

_RECORDS_SCHEMA = StructType(
    [*make_struct(fetched_at=TIMESTAMP_NTZ, page=INT, row_pos=INT), *ATTRIBUTION[1:]]
)


def get_records_table(run: Run) -> DatePartitionedTable:
    """Return the records table, which mirrors ``attribution`` with each record's response position instead of a log id."""
    return run.warehouse.by_day(
        TABLE_NAME, _RECORDS_SCHEMA, "event_date", ATTRIBUTION_KEY
    )


def load_responses(run: Run, folder: str) -> DatePartitionedTable:
    """Load the new files in ``folder``, inserting records that are not already in the table.

    Responses without rows, misnamed files and rows with invalid timestamps are recorded as data quality findings.
    """
    table = get_records_table(run)

    def load_batch(files: DataFrame) -> None:
        with ScratchDir(run.spark, TABLE_NAME) as scratch:
            pages = scratch.table(attribution.parse_response_pages(files))
            log_df = attribution.flatten_response_pages(pages)
            run_concurrently(
                run.spark,
                partial(
                    sinks.insert_if_absent,
                    table,
                    attribution.deduplicate_response_log(log_df, run.studio),
                    ATTRIBUTION_KEY,
                ),
                partial(
                    record_suspects,
                    run,
                    TABLE_NAME,
                    pages.withColumnRenamed("page", "payload_id"),
                ),
                partial(
                    record_findings,
                    run,
                    TABLE_NAME,
                    UNDATED_ROWS,
                    attribution.get_invalid_timestamp_rows(log_df, run.studio, "page"),
                ),
            )

    process_new_files(
        run, ResponseFiles(run.spark, folder, ["record_type"]), TABLE_NAME, load_batch
    )
    return table
