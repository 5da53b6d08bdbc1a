"""Gold layer: the sales detail and monthly category summary tables, both partitioned by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analytics.sales import CONTROL_TOTALS, control_totals, monthly_category
from tallyhouse.analytics.star import sales_detail
from tallyhouse.entities import ENTITIES, ORDER_ITEMS, Entity, EntityTables
from tallyhouse.functions.money import TOTAL_TYPE
from tallyhouse.operators.joins import join_lookup, hint_merge_join_if_large, union_all
from tallyhouse.operators.merge import IS_DATA_CHANGE, MergeSpec
from tallyhouse.plans.silver import SilverLayer, version_property
from tallyhouse.runtime.metrics import observe_metrics
from tallyhouse.runtime.scratch import staged
from tallyhouse.runtime.session import configure_task_sizes
from tallyhouse.sources.version_log import partition_of
from tallyhouse.sources.versioned import Properties, VersionedTable

DETAIL_TABLE = "gold_sales_detail"
MONTHLY_TABLE = "gold_monthly_category"

# Detail columns whose old and new values appear in the change log, keyed by their alias in the log.
LOGGED_COLUMNS = {"month": "order_month", "net_sales": "net_sales", "profit": "profit"}


class GoldLayer:
    """Gold tables that record their source versions, so the next run can complete an interrupted update."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.detail = VersionedTable(spark, f"{path}/{DETAIL_TABLE}")
        self.monthly = VersionedTable(spark, f"{path}/{MONTHLY_TABLE}")
        self._observed_totals: dict[int, dict] = {}

    def control_totals(self) -> DataFrame:
        """Return the latest detail version's control totals from this instance's write metrics, or else a scan."""
        totals = control_totals(self.detail.read())
        cached_totals = self._observed_totals.get(self.detail.latest.number)
        if cached_totals is None:
            return totals
        literal_columns = (
            F.lit(cached_totals[name]).cast(dtype).alias(name)
            for name, dtype in totals.dtypes
        )
        return totals.sparkSession.range(1, numPartitions=1).select(*literal_columns)

    def is_behind(self, silver: SilverLayer) -> bool:
        """Return whether the detail table lags behind silver, or the summary lags behind the detail table."""
        detail_version = self.detail.latest
        if (
            self.monthly.latest.properties.get("detail_version")
            != detail_version.number
        ):
            return True
        return not silver.versions().items() <= detail_version.properties.items()

    def rebuild(self, silver: SilverLayer) -> None:
        """Fully rebuild both tables from silver, replacing their data and schemas."""
        self.publish(silver.read(), silver.versions())

    def publish(
        self, tables: EntityTables, silver_versions: Properties | None = None
    ) -> None:
        """Overwrite both tables from a clean star schema. Without ``silver_versions``, the next refresh rebuilds."""
        configure_task_sizes(*(tables[entity] for entity in ENTITIES))
        detail_df, observation = observe_metrics(
            sales_detail(tables, by_month=True), CONTROL_TOTALS
        )
        unknown_versions = {version_property(entity): None for entity in ENTITIES}
        detail_version = self.detail.overwrite(
            detail_df, "order_month", properties=silver_versions or unknown_versions
        )
        self._observed_totals = {detail_version.number: observation.get}
        self._rebuild_monthly()

    def refresh(self, silver: SilverLayer) -> DataFrame | None:
        """Incrementally apply inserts, updates and deletes from silver, and return the change log.

        Unaffected month partitions are not rewritten in either table. If silver's change data is unavailable, as on
        the first run, this rebuilds gold and returns ``None``.
        """
        changed_keys = {
            entity: self._revised_keys(silver, entity) for entity in ENTITIES
        }
        if any(keys is None for keys in changed_keys.values()):
            self.rebuild(silver)
            return None
        tables = silver.read()
        configure_task_sizes(
            self.detail.read(), *(tables[entity] for entity in ENTITIES)
        )
        old_value_exprs = {
            f"old_{name}": f"previous.{column}"
            for name, column in LOGGED_COLUMNS.items()
        }
        merge_spec = MergeSpec(
            ORDER_ITEMS.key, delete_when="order_id IS NULL", notes=old_value_exprs
        )
        with staged(
            _get_affected_keys(ORDER_ITEMS, changed_keys, tables).distinct(),
            "affected-items",
        ) as affected_keys:
            items = tables[ORDER_ITEMS].join(
                hint_merge_join_if_large(affected_keys), ORDER_ITEMS.key, "left_semi"
            )
            detail_df = sales_detail(tables.replacing(ORDER_ITEMS, items))
            merge = self.detail.prepare_merge(
                affected_keys.join(detail_df, ORDER_ITEMS.key, "left"),
                affected_keys,
                merge_spec,
            )
        self.detail.commit(merge.stage(), silver.versions())
        self.detail.tidy()
        self._refresh_monthly()
        change_exprs = [
            expr
            for name, column in LOGGED_COLUMNS.items()
            for expr in (f"old_{name}", f"{column} AS new_{name}")
        ]
        return merge.changes.where(IS_DATA_CHANGE).selectExpr(
            ORDER_ITEMS.key, "change_type", *change_exprs
        )

    def _revised_keys(self, silver: SilverLayer, entity: Entity) -> DataFrame | None:
        since_version = self.detail.latest.properties.get(version_property(entity))
        if since_version is None or not silver.tables[entity].knows_changes(
            since_version
        ):
            return None
        changes = silver.tables[entity].read_changes(
            since_version, notes=["is_resend boolean"]
        )
        return changes.where(f"{IS_DATA_CHANGE} AND is_resend IS NOT TRUE").select(
            entity.key
        )

    def _rebuild_monthly(self) -> None:
        summary = monthly_category(self.detail.read(), stored=True)
        self.monthly.overwrite(
            summary,
            "order_month",
            properties={"detail_version": self.detail.latest.number},
        )

    def _refresh_monthly(self) -> None:
        since_version = self.monthly.latest.properties.get("detail_version")
        detail_version = self.detail.latest
        if since_version is None:
            self._rebuild_monthly()
            return
        base_version = self.detail.log.get(since_version)
        changed_months = set(
            map(
                partition_of,
                {*base_version.parts, *base_version.masks}
                ^ {*detail_version.parts, *detail_version.masks},
            )
        )
        summary = monthly_category(
            self.detail.read(partitions=changed_months), stored=True
        )
        self.monthly.append(
            summary,
            replace_partitions=changed_months,
            properties={"detail_version": detail_version.number},
        )


def _get_affected_keys(
    entity: Entity, changed_keys: dict[Entity, DataFrame], tables: EntityTables
) -> DataFrame:
    """Return the keys of records that changed or have a changed ancestor. The result may contain duplicates."""
    parent_keys = {
        parent.key: hint_merge_join_if_large(
            _get_affected_keys(parent, changed_keys, tables)
        )
        for parent in entity.parents
    }
    cascaded_keys = (
        join_lookup(tables[entity], ids, key, "left_semi").select(entity.key)
        for key, ids in parent_keys.items()
    )
    return union_all([changed_keys[entity], *cascaded_keys])


def compute_restatement(published: DataFrame, current: DataFrame) -> DataFrame:
    """Return changed monthly category metrics for previously published months, treating missing values as 0."""
    combined = published.selectExpr("*", "'old' AS side").unionByName(
        current.selectExpr("*", "'new' AS side")
    )
    metric_types = {
        "num_orders": "bigint",
        "net_sales": TOTAL_TYPE,
        "profit": TOTAL_TYPE,
    }
    comparison = combined.groupBy("order_month", "category").agg(
        F.expr("any(side = 'old') AS was_published"),
        *(
            F.expr(
                f"CAST(nvl(max(IF(side = '{side}', {name}, NULL)), 0) AS {dtype}) AS {side}_{name}"
            )
            for name, dtype in metric_types.items()
            for side in ("old", "new")
        ),
    )
    change_condition = " OR ".join(f"old_{name} != new_{name}" for name in metric_types)
    flagged_df = comparison.withColumn(
        "was_published", F.expr("any(was_published) OVER (PARTITION BY order_month)")
    )
    return flagged_df.where(f"was_published AND ({change_condition})").drop(
        "was_published"
    )


def build_gold(
    spark: SparkSession, silver_dir: str, gold_dir: str, incremental: bool = False
) -> DataFrame:
    """Publish both gold tables from the silver layer and return the stored monthly summary."""
    silver = SilverLayer(spark, silver_dir)
    gold = GoldLayer(spark, gold_dir)
    if incremental:
        gold.refresh(silver)
    else:
        gold.rebuild(silver)
    return gold.monthly.read()
