"""Run or preview a full refresh of the tables from each station's latest poll."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from brisa.functions.readings import parameter_columns
from brisa.operators.polls import (
    LATEST,
    LOCATIONS,
    POLL_ORDER,
    item_columns,
    get_latest_measurements,
    get_latest_polls,
    validate_polls,
    station_columns,
    filter_valid_polls,
)
from brisa.operators.shapes import unpivot_parameters, create_empty_df
from brisa.plans.loads.polled import screen_and_load
from brisa.plans.loads.widen import discover_parameters, extract_parameter_names
from brisa.runtime import checkpoint_df
from brisa.schemas import (
    BIGINT,
    DOUBLE,
    MEASUREMENT_KEY,
    PARAMETERS,
    STATION_KEY,
    TEXT,
    build_schema,
)
from brisa.sources.inputs import Inputs, Landing
from brisa.sources.tables import Table
from brisa.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5


class EmptyBatchError(RuntimeError):
    """Raised when a batch has no valid polls. This suggests an outage, so the table must not be truncated."""


def ignored_parameters(warehouse: Warehouse) -> Table:
    """Return the table of parameters that the last refresh left out of the schema, with their item counts."""
    return warehouse.table(
        "ignored_parameters", build_schema(parameter=TEXT, items=BIGINT)
    )


def refresh(
    warehouse: Warehouse,
    landing: Landing,
    reset: bool = False,
    parameters: Sequence[str] | None = None,
) -> None:
    """Overwrite the measurement table's data and schema with one row per station from its latest poll.

    The columns are ``parameters``, or by default those discovered in the polls. With ``reset``, both
    tables are recreated first and the stations are reloaded; without it the station table is unchanged,
    and an empty batch raises :class:`EmptyBatchError`.
    """

    def replace_stations(polls_df: DataFrame) -> None:
        warehouse.replace_rows(
            warehouse.stations,
            get_latest_polls(polls_df, STATION_KEY).drop(*POLL_ORDER),
        )

    def replace_measurements(polls_df: DataFrame) -> None:
        latest_df = checkpoint_df(get_latest_polls(polls_df, STATION_KEY))
        if not reset and latest_df.isEmpty():
            raise EmptyBatchError(
                f"no usable poll to replace {warehouse.measurements.path} with"
            )
        names = discover_parameters(latest_df) if parameters is None else parameters
        wide_df = latest_df.select(*MEASUREMENT_KEY, *parameter_columns(names))
        warehouse.replace_rows(warehouse.measurements, wide_df, wide_df.schema)
        ignored_df = extract_parameter_names(latest_df).filter(
            ~col("parameter").isin(list(names))
        )
        ignored_parameters(warehouse).overwrite(
            ignored_df.groupBy("parameter").agg(count("*").alias("items"))
        )

    if reset:
        warehouse.stations.recreate()
        warehouse.measurements.recreate()
        screen_and_load(
            warehouse,
            LOCATIONS,
            landing.location_polls,
            landing.registry,
            station_columns(),
            replace_stations,
        )
    columns = item_columns(warehouse.grain)
    screen_and_load(
        warehouse,
        LATEST,
        landing.latest_polls,
        landing.registry,
        columns,
        replace_measurements,
    )


def preview(landing: Landing, num_rows: int = PREVIEW_ROWS) -> dict[str, DataFrame]:
    """Return the first rows by id of the polled ``stations`` and latest ``measurements``. Nothing is written."""
    valid_df = filter_valid_polls(
        validate_polls(
            LOCATIONS, landing.location_polls, landing.registry, col("station")
        )
    )
    sections = {
        "stations": get_latest_polls(
            valid_df.select(station_columns()), STATION_KEY
        ).drop(*POLL_ORDER),
        "measurements": get_latest_measurements(
            landing.latest_polls, landing.registry, STATION_KEY, "day"
        ),
    }
    return {
        name: section_df.orderBy("location_id").limit(num_rows)
        for name, section_df in sections.items()
    }


def refresh_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a measurement table with columns discovered from the data, and return it in long format."""
    warehouse = Warehouse.scratch(spark)
    warehouse.measurements.create_if_absent()
    try:
        refresh(warehouse, Inputs(spark, data_dir).landing())
    except EmptyBatchError as error:
        log.warning("%s", error)
    wide_df = warehouse.measurements.read()
    parameters = [name for name in wide_df.columns if name not in MEASUREMENT_KEY]
    if not parameters:
        return create_empty_df(
            spark, build_schema(wide_df.schema, parameter=TEXT, value=DOUBLE)
        )
    return unpivot_parameters(wide_df, MEASUREMENT_KEY, parameters)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both tables from the polls, and return the stations joined to their latest measurements."""
    warehouse = Warehouse.scratch(spark)
    refresh(
        warehouse, Inputs(spark, data_dir).landing(), reset=True, parameters=PARAMETERS
    )
    return warehouse.stations.read().join(
        warehouse.measurements.read(), "location_id", "full"
    )


def extract_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the station and measurement previews, labelled by ``section``."""
    stations, measurements = (
        section_df.select(lit(name).alias("section"), "*")
        for name, section_df in preview(Inputs(spark, data_dir).landing()).items()
    )
    return stations.unionByName(measurements, allowMissingColumns=True)
