"""DataFrame access to the bronze, silver and gold tables for use in reports.

:func:`open_grid` accepts either a catalog, whose stored tables are read directly, or a data
directory of feed tables. For the latter, silver and gold are lazy query plans over bronze, so
Spark reads only the columns and utilities that a report uses.
"""

import datetime
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederlake import schemas
from feederlake.functions.numbers import is_positive
from feederlake.operators.conform import union_all
from feederlake.operators.expectations import expect_or_drop
from feederlake.operators.keyed import latest_per_key
from feederlake.options import ModelOptions
from feederlake.plans import gold, silver
from feederlake.schemas import CIRCUIT_KEY, LOAD_ORDER, PROJECT_KEY
from feederlake.sources.datasets import read_feed
from feederlake.sources.feeds import (
    BUILT_IN_FEEDS,
    CIRCUITS,
    INSTALL_DER,
    PLANNED_DER,
    Feed,
    filter_feeds,
)
from feederlake.storage.catalog import Catalog


class Grid:
    """Silver and gold tables derived on demand. ``bronze`` returns a feed's bronze DataFrame."""

    def __init__(
        self,
        bronze: Callable[[Feed], DataFrame],
        feeds: Sequence[Feed] = BUILT_IN_FEEDS,
        options: ModelOptions | None = None,
    ):
        self.bronze = bronze
        self.feeds = list(feeds)
        self.options = options or ModelOptions()

    def before(self, cutoff_date: datetime.date) -> "Grid":
        """Return a grid built only from rows ingested before ``cutoff_date``."""
        is_before_cutoff = F.col("ingestion_date") < cutoff_date
        return Grid(
            lambda feed: self.bronze(feed).filter(is_before_cutoff),
            self.feeds,
            self.options,
        )

    def gather(
        self, feeds: Sequence[Feed], transform: Callable[[Feed, DataFrame], DataFrame]
    ) -> DataFrame:
        """Transform each feed's bronze table to a common schema and union the results."""
        return union_all(transform(feed, self.bronze(feed)) for feed in feeds)

    def delivered(self, feeds: Sequence[Feed], *fields: str) -> DataFrame:
        """Select model fields from all bronze rows, plus table_name, utility_id and lineage."""
        return self.gather(feeds, lambda feed, df: select_raw_fields(feed, df, *fields))

    def project_versions(self, feed_name: str) -> DataFrame:
        """Return every delivered version of the installed or planned projects as silver rows."""
        return self._silver(feed_name, silver.project_rows)

    def circuit_days(self) -> DataFrame:
        """Return each circuit's state for each delivery date, including invalid states."""
        return self._silver(CIRCUITS, silver.daily_circuit_states)

    def circuit_candidates(self) -> DataFrame:
        """``silver.circuits`` together with the rows that its expectations drop."""
        return self._silver(CIRCUITS, silver.circuit_candidates)

    def circuits(self) -> DataFrame:
        """The current circuits: ``silver.circuits_scd``."""
        valid_df = expect_or_drop(
            self.circuit_candidates(), silver.CIRCUIT_EXPECTATIONS
        )
        return latest_per_key(valid_df, CIRCUIT_KEY, ["ingestion_date"])

    def delivered_circuits(self) -> DataFrame:
        """Return the key of every circuit ever delivered, with an ``is_current`` flag."""
        is_current = F.expr("bool_or(data_quality_flag = 'VALID') AS is_current")
        return self.circuit_candidates().groupBy(*CIRCUIT_KEY).agg(is_current)

    def installed(self) -> DataFrame:
        """The current installed projects: ``silver.install_der``."""
        latest_df = latest_per_key(
            self.project_versions(INSTALL_DER), PROJECT_KEY, LOAD_ORDER
        )
        return latest_df.select(*schemas.SILVER_INSTALL_DER)

    def planned(self) -> DataFrame:
        """Return the current planned projects (``silver.planned_der``)."""
        latest_df = latest_per_key(
            self.project_versions(PLANNED_DER), PROJECT_KEY, LOAD_ORDER
        )
        return latest_df.select(*schemas.SILVER_PLANNED_DER)

    def circuit_mart(self) -> DataFrame:
        """The circuits with their project counts: ``gold.circuit``."""
        mart_df = gold.with_project_counts(
            self.circuits(), self.installed(), self.planned()
        )
        return mart_df.select(*schemas.GOLD_CIRCUIT)

    def projects(self) -> DataFrame:
        """Every project once, installed or planned: ``gold.circuit_der``.

        The winner among all versions of both feeds is also the winner among the two silver rows,
        so one shuffle does the work of three.
        """
        versions = gold.to_project_list_rows(
            self.project_versions(INSTALL_DER),
            self.project_versions(PLANNED_DER),
            self.options,
        )
        latest_df = latest_per_key(versions, PROJECT_KEY, gold.PROJECT_LIST_SEQUENCE)
        return latest_df.select(*schemas.GOLD_CIRCUIT_DER)

    def rated_projects(self) -> DataFrame:
        """Return the projects with a finite, positive nameplate rating."""
        return self.projects().filter(is_positive("nameplate_rating_mw"))

    def _silver(self, feed_name: str, transform: Callable[..., DataFrame]) -> DataFrame:
        feeds = filter_feeds(self.feeds, feed_name)
        return self.gather(feeds, lambda feed, df: transform(feed, df, self.options))


class StoredGrid(Grid):
    """Silver and gold tables read from a catalog, as of its last update."""

    def __init__(self, catalog: Catalog):
        super().__init__(
            lambda feed: catalog.bronze(feed).read(), catalog.feeds, catalog.options
        )
        self._catalog = catalog

    def circuit_candidates(self) -> DataFrame:
        candidates = self._catalog.circuits.read().unionByName(
            self._catalog.circuits_quarantine.read()
        )
        return candidates.select(*schemas.SILVER_CIRCUITS)

    def circuits(self) -> DataFrame:
        return self._catalog.circuits_scd.read().select(*schemas.SILVER_CIRCUITS)

    def delivered_circuits(self) -> DataFrame:
        # A stored circuit stays current even if a later delivery fails the expectations.
        keys_df = self.circuit_candidates().select(
            *CIRCUIT_KEY, F.lit(False).alias("is_current")
        )
        keys_df = keys_df.union(self.circuits().select(*CIRCUIT_KEY, F.lit(True)))
        return keys_df.groupBy(*CIRCUIT_KEY).agg(
            F.bool_or("is_current").alias("is_current")
        )

    def installed(self) -> DataFrame:
        return self._catalog.install_der.read().select(*schemas.SILVER_INSTALL_DER)

    def planned(self) -> DataFrame:
        return self._catalog.planned_der.read().select(*schemas.SILVER_PLANNED_DER)

    def circuit_mart(self) -> DataFrame:
        return self._catalog.circuit.read().select(*schemas.GOLD_CIRCUIT)

    def projects(self) -> DataFrame:
        return self._catalog.circuit_der.read().select(*schemas.GOLD_CIRCUIT_DER)


def select_raw_fields(feed: Feed, bronze_df: DataFrame, *fields: str) -> DataFrame:
    """Select a feed's model fields as delivered, plus table_name, utility_id and lineage."""
    return bronze_df.select(
        F.lit(feed.table_name).alias("table_name"),
        F.lit(feed.utility_id).alias("utility_id"),
        *map(feed.field, fields),
        *LOAD_ORDER,
    )


def open_grid(spark: SparkSession, data_dir: str) -> Grid:
    """Open a catalog or a data directory of feed tables as a :class:`Grid`."""
    if Catalog.is_at(spark, data_dir):
        return StoredGrid(Catalog(spark, data_dir))
    return Grid(lambda feed: read_feed(spark, data_dir, feed))
