"""A reporting star schema: sales facts that reference products and vendors by surrogate key.

The daily pipeline drops sales with an unlisted product or vendor. Here, late-arriving dimensions
are handled with inferred members: each id gets a dimension row when it is first seen, and its name
is filled in once a list provides one. Facts are therefore never delayed or rewritten.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, struct, when

from tillroll.operators.joins import HotKeySampler, lookup_join
from tillroll.operators.ranking import running_totals
from tillroll.operators.validation import filter_valid_sales
from tillroll.plans.run import Run
from tillroll.settings import Settings
from tillroll.sources.layout import PRODUCT_LIST, VENDOR_LIST
from tillroll.sources.manifests import Manifest
from tillroll.sources.snapshots import SnapshotTable
from tillroll.sources.storage import materialize, temporary_folder
from tillroll.sources.zones import run_concurrently

# Surrogate key for facts with a null product id. It is never assigned to a dimension member.
UNKNOWN_MEMBER_KEY = 0

_FACT_COLUMNS = (
    "sale_id",
    "arrival_date",
    "sale_date",
    "quantity_sold",
    "sale_currency",
)


@dataclass(frozen=True)
class Dimension:
    """A dimension table with one member per id.

    Surrogate keys start at 1 and are assigned in load order, then by id within a load. The columns
    are ``<subject>_key``, ``_id``, ``_listed``, ``_updated_date`` and ``_name``.
    """

    subject: str
    table: SnapshotTable

    def column(self, suffix: str) -> str:
        """Return the column name ``<subject>_<suffix>``."""
        return f"{self.subject}_{suffix}"

    def merge(self, facts: DataFrame, records: DataFrame) -> DataFrame:
        """Upsert a member for each id in a load, and return the updated dimension.

        Each name comes from the latest record, with ties going to the greatest name. Names
        therefore do not depend on load order, and the merge is idempotent.
        """
        key_col, id_col, name_col, listed_col, updated_col = map(
            self.column, ("key", "id", "name", "listed", "updated_date")
        )
        record = struct(updated_col, name_col)
        candidates = records.select(
            id_col, record.alias("record"), lit(None).cast("long").alias(key_col)
        )
        candidates = candidates.unionByName(
            facts.select(id_col).distinct(), allowMissingColumns=True
        )
        if (existing := self.table.read()) is not None:
            candidates = candidates.union(
                existing.select(id_col, when(col(listed_col), record), key_col)
            )
        members = (
            candidates.filter(col(id_col).isNotNull())
            .groupBy(id_col)
            .agg(F.max(key_col).alias(key_col), F.max("record").alias("record"))
            .select(key_col, id_col, isnotnull("record").alias(listed_col), "record.*")
        )
        with temporary_folder(facts.sparkSession) as temp_dir:
            members = materialize(members, temp_dir)
            max_key = members.agg(F.max(key_col)).first()[0] or UNKNOWN_MEMBER_KEY
            new_members = members.filter(col(key_col).isNull())
            new_members = running_totals(new_members, [], [id_col], {"number": lit(1)})
            new_members = new_members.withColumn(
                key_col, col("number") + max_key
            ).select(members.columns)
            return self.table.write(
                members.filter(col(key_col).isNotNull()).union(new_members)
            )


class SalesStarSchema:
    """The ``products``, ``vendors`` and ``facts`` tables in a folder. Supports a single writer.

    Each load writes the dimensions first, then its facts to a separate folder. This preserves
    referential integrity and makes an interrupted load safe to retry.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.products = Dimension("product", SnapshotTable(spark, f"{folder}/products"))
        self.vendors = Dimension("vendor", SnapshotTable(spark, f"{folder}/vendors"))
        self._loads = SnapshotTable(spark, f"{folder}/facts")

    def load_ids(self) -> list[str]:
        """Return the ids of completed loads, in load order."""
        return [
            self._loads.manifest(version).made_from["load"]
            for version in self._loads.versions()
        ]

    def load(
        self, load_id: str, sales: DataFrame, products: DataFrame, vendors: DataFrame
    ) -> bool:
        """Load valid sales and dimension records. Return False if the load was already applied."""
        if load_id in self.load_ids():
            return False
        facts = filter_valid_sales(sales)
        merge_tasks = (
            partial(self.products.merge, facts, products),
            partial(self.vendors.merge, facts, vendors),
        )
        sampler = HotKeySampler(facts, "product_id", "vendor_id")
        keyed_facts = facts
        for members in run_concurrently(self.spark, merge_tasks):
            key_col, id_col = members.columns[:2]
            keyed_facts = lookup_join(
                keyed_facts,
                members.select(id_col, key_col),
                id_col,
                "left",
                like=sampler,
                unique=True,
            )
        keyed_facts = keyed_facts.select(*_FACT_COLUMNS, "product_key", "vendor_key")
        observation = Observation()
        keyed_facts = keyed_facts.fillna({"product_key": UNKNOWN_MEMBER_KEY}).observe(
            observation, count("*").alias("n")
        )
        with self._loads.staged(keyed_facts) as publish:
            publish(Manifest(observation.get["n"], {"load": load_id}))
        return True

    def facts(self) -> DataFrame:
        """Return the stored fact rows of all completed loads."""
        if not (versions := self._loads.versions()):
            raise FileNotFoundError(
                f"nothing has been loaded into {self._loads.folder}"
            )
        return self.spark.read.parquet(*map(self._loads.path, versions))

    def described_facts(self) -> DataFrame:
        """Return the facts enriched with each dimension's current key, id, name and listed flag."""
        enriched = facts = self.facts()
        sampler = HotKeySampler(facts, "product_key", "vendor_key")
        output_cols = list(_FACT_COLUMNS)
        for dimension in (self.products, self.vendors):
            dim_cols = [
                dimension.column(suffix) for suffix in ("key", "id", "name", "listed")
            ]
            members = dimension.table.read().select(dim_cols)
            enriched = lookup_join(
                enriched, members, dim_cols[0], "left", like=sampler, unique=True
            )
            output_cols += dim_cols
        return enriched.select(output_cols).fillna({"product_listed": False})


def load_star_schema(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    run_dates: Sequence[date],
    settings: Settings = Settings(),
) -> list[date]:
    """Load the run dates missing from ``<output_root>/Star`` from the valid zone, and return them.

    The load includes the current product and vendor lists and their update feeds. The load id
    records the dates it covers, so date ranges may overlap between calls.
    """
    run = Run(spark, input_root, output_root, settings)
    star = SalesStarSchema(spark, f"{output_root}/Star")
    loaded_days = {day for load_id in star.load_ids() for day in load_id.split()}
    pending_days = sorted(
        {day for day in run_dates if day.isoformat() not in loaded_days}
    )
    if pending_days:
        update_feeds = (run.inputs.product_updates, run.inputs.vendor_updates)
        dim_records = (
            list_df.unionByName(feed.read_if_present())
            for list_df, feed in zip(run.lists(PRODUCT_LIST, VENDOR_LIST), update_feeds)
        )
        star.load(
            " ".join(map(str, pending_days)),
            run.outputs.valid.read_finished(pending_days),
            *dim_records,
        )
    return pending_days
