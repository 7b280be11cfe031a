"""The lakehouse jobs: landing, dimensions, the fact loads, gold, backfill and refresh.

``Lakehouse`` runs the operators step by step against stored tables under one root:
bronze (raw rows plus lineage), silver (dimensions, calendar, fact, quarantine) and
gold (the wide table S and the KPI tables).  Every step gates its input before it
writes; a failed gate raises ``DataQualityError`` and leaves the target untouched.
Intermediate batches that several actions read are written once under ``_work`` and
read back, which cuts the lineage and survives the loss of executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana import schemas as S
from kirana.operators import dimensions as D
from kirana.operators import facts as FX
from kirana.operators import kpis
from kirana.operators.conform import conform_source, conform_transactions, union_sources
from kirana.operators.history import update_history
from kirana.operators.keys import CREATED, SURROGATE_KEY, with_surrogate_keys
from kirana.operators.lookup import not_matching_parts
from kirana.operators.merge import (
    filter_after_watermark, high_watermark_value, merge_changes, taken_back, upsert_dimension,
    upsert_dimension_protected,
)
from kirana.operators.quality import enforce, gate_report, orphan_keys
from kirana.operators.star import denormalize_sales
from kirana.plans.model import ModelSettings
from kirana.sources.lineage import stamp_lineage
from kirana.sources.raw import RawTables, check_schema
from kirana.sources.store import NULL_PARTITION, TableStore

BRONZE, SILVER, GOLD, WORK = "bronze", "silver", "gold", "_work"
#: Holds what the last daily load found in the dimensions, and how far that load came.
BEFORE_LOAD = "_before_load"
DEFAULT_MIN_ROWS = 50_000
#: Files for each day of the fact from which on a daily load brings a day's sales together.
MOST_FILES = 4

TABLE_DESCRIPTIONS = {
    "dim_customer": "Current customers of both companies, one row per customer_id (type 1).",
    "dim_product": "Current products of both companies, one row per product_id (type 1).",
    "dim_store": "Current stores of both companies, one row per store_id (type 1).",
    "dim_date": "Calendar, one row per day, with an April-to-March fiscal year.",
    "fact_sales": "Sales line items of both companies, newest version per transaction_id.",
    "fact_changes": "Every sale that a daily load inserted or replaced, with old and new values.",
    "customer_history": "Loyalty tier of each customer by period, the last one open (type 2).",
    "fact_quarantine": "Sales set aside instead of loaded, with the rule they broke.",
    "denormalized_sales": "Wide sales table: each sale with its customer's, product's, "
                          "store's and day's current attributes. It's rebuilt in full.",
    "monthly_revenue_by_category": "Monthly revenue, units, orders and buyers by company "
                                   "and category.",
    "store_performance": "Revenue, orders and average basket value per store.",
    "customer_segment_summary": "Buying customers and revenue by loyalty segment and company.",
}
WIDE_COLUMN_DESCRIPTIONS = {
    "transaction_id": "Sale id; one line item is one order",
    "customer_name": "Customer's first and last name, as the source wrote them",
    "customer_city": "Customer's home city, not where the sale happened",
    "store_city": "City of the store where the sale happened",
    "total_amount": "Line amount in INR, returns negative",
    "unit_price": "Price at the time of sale, from the fact",
    "fiscal_year": "Fiscal year, April to March, labelled by the year it starts in",
    "source_system": "Company whose system recorded the sale: 'acquirer' or 'acquired'",
}


def apply_changes(store: TableStore, current: DataFrame | None, changes: DataFrame, layer: str = SILVER,
                  name: str = "fact_sales", partition: str = "transaction_date") -> DataFrame:
    """Carry out stored ``changes`` (see ``merge_changes``) on sales partitioned by a date column.

    Only the partitions that a change takes a row from or puts one in are rewritten: their new
    contents are staged and swapped in, and the predicate on the partition column prunes
    all others from the scan.  A touched partition left with no rows is emptied.

    Sales that stay are written to the partition they were read from without a shuffle, which leaves
    one more file in it.  Once partitions have several files, all their rows are brought together.
    """
    columns = list(dict.fromkeys([*S.SALES_COLUMNS, partition]))
    replaced = F.col("change_type") == "update_preimage"
    entering = changes.filter(~replaced).select(*columns)
    if current is None:
        return store.replace(entering, layer, name, partition_by=[partition],
                             comment=TABLE_DESCRIPTIONS.get(name), durable=True, sort_by=["transaction_id"])
    days = sorted(r[0] for r in changes.select(partition).distinct().collect())
    if days:
        in_place, moved = not_matching_parts(current.filter(F.col(partition).isin(days)), "transaction_id",
                                             changes.filter(replaced).select("transaction_id"))
        moved = moved.unionByName(entering)
        if len(current.inputFiles()) > MOST_FILES * len(days):
            in_place, moved = None, moved.unionByName(in_place)
        store.replace_days(moved, layer, name, partition, days, in_place, sort_by=["transaction_id"])
    return store.read(layer, name).select(*columns)


class Lakehouse:
    """Stored lakehouse tables under ``root``, loaded from the raw tables in ``raw_dir``.

    ``sources`` names the companies whose tables are landed and loaded, all by default.  With a
    ``catalog_prefix`` of its own, a lake stands beside others in one catalog.
    """

    def __init__(self, spark: SparkSession, raw_dir: str, root: str,
                 settings: ModelSettings | None = None, min_rows: int = DEFAULT_MIN_ROWS,
                 raw_format: str = "parquet", catalog_prefix: str = "",
                 sources: Sequence[str] = S.SOURCES):
        self.spark = spark
        self.raw = RawTables(spark, raw_dir, file_format=raw_format)
        self.store = TableStore(spark, root, catalog_prefix=catalog_prefix)
        self.settings = settings or ModelSettings()
        self.min_rows = min_rows
        self.sources = tuple(sources)
        self.manifest = [e for e in S.MANIFEST if e.source_system in self.sources]

    # helpers -----------------------------------------------------------------------
    def table(self, layer: str, name: str) -> DataFrame | None:
        return self.store.read(layer, name)

    def _persist(self, df: DataFrame, name: str) -> DataFrame:
        """Write an intermediate batch once and read it back."""
        return self.store.replace(df, WORK, name)

    def _bronze(self, source_system: str, entity: str) -> DataFrame:
        return self.store.read(BRONZE, S.manifest_entry(source_system, entity).bronze_table)

    # bronze ------------------------------------------------------------------------
    def land(self, entities: Sequence[str] | None = None) -> DataFrame:
        """Land every raw table unchanged with lineage columns; one summary row each.

        ``entities`` limits this to some kinds of tables, such as customers.  All schemas are checked before the first write, so drift writes nothing.
        """
        checked = [(e, check_schema(self.raw.read_unchecked(e.table), self.raw.schemas[e.table],
                                    e.table)) for e in self.manifest if entities is None or e.entity in entities]
        run_time = self.settings.run_time_col()

        def land_one(item):
            entry, df = item
            return self.store.replace(stamp_lineage(df, entry.source_system, run_time),
                                      BRONZE, entry.bronze_table,
                                      comment=f"Raw {entry.table} as landed")

        # the tables are independent: submit their jobs concurrently
        with ThreadPoolExecutor(max_workers=4) as pool:
            landed = list(pool.map(land_one, checked))
        parts = []
        for (entry, _), stored in zip(checked, landed):
            parts.append(stored.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(entry.bronze_table).alias("bronze_table"),
                F.lit(entry.source_system).alias("source_system"),
                F.lit(entry.file_name).alias("source_file"), "row_count"))
        return reduce(DataFrame.unionByName, parts)

    # silver: dimensions ------------------------------------------------------------
    def _dimension_batch(self, entity: str) -> DataFrame:
        rows = union_sources(*[conform_source(self._bronze(src, entity), src, entity)
                               for src in self.sources])
        build = {"customers": D.customer_dimension, "products": D.product_dimension,
                 "stores": D.store_dimension}[entity]
        return build(rows, self.settings.run_time_col())

    def build_dimension(self, entity: str, protected: Sequence[str] = ()) -> DataFrame:
        """Gate the conformed batch, then upsert it into the stored dimension.

        Rows already stored keep their values in the ``protected`` columns.  Customers also
        have a surrogate key and the time of their first load, which stay as they are.
        """
        name, key, gates = {
            "customers": ("dim_customer", "customer_id", D.customer_gates()),
            "products": ("dim_product", "product_id", D.product_gates()),
            "stores": ("dim_store", "store_id", D.store_gates()),
        }[entity]
        batch = self._persist(self._dimension_batch(entity), f"{name}_batch")
        enforce(gate_report(batch, gates))
        current = self.table(SILVER, name)
        if entity == "customers":
            batch = with_surrogate_keys(batch, current, key, self.settings.run_time_col())
            protected = [*protected, SURROGATE_KEY, CREATED]
        merged = (upsert_dimension_protected(current, batch, [key], list(protected))
                  if protected and current is not None else upsert_dimension(current, batch, [key]))
        return self.store.replace(merged, SILVER, name, comment=TABLE_DESCRIPTIONS[name],
                                  durable=True)

    def record_loyalty(self, as_of: date, tiers: DataFrame | None = None) -> DataFrame:
        """Bring the loyalty history up to date with the tiers of a day, by default the stored customers'."""
        if tiers is None:
            tiers = self.table(SILVER, "dim_customer")
        history = update_history(self.table(SILVER, "customer_history"), tiers, "customer_id", "loyalty_segment", as_of)
        return self.store.replace(history, SILVER, "customer_history", comment=TABLE_DESCRIPTIONS["customer_history"],
                                  durable=True)

    def build_calendar(self) -> DataFrame:
        s = self.settings
        cal = D.date_dimension(self.spark, s.calendar_start, s.calendar_end,
                               s.fiscal_start_month)
        return self.store.replace(cal, SILVER, "dim_date", comment=TABLE_DESCRIPTIONS["dim_date"])

    def _dims(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return (self.table(SILVER, "dim_customer"), self.table(SILVER, "dim_product"),
                self.table(SILVER, "dim_store"))

    def _classify(self, rows: DataFrame, raw: DataFrame) -> DataFrame:
        """``rows`` with the rule that each breaks; ``raw`` holds them and maybe others."""
        c, p, s = self._dims()
        unknown = self._persist(orphan_keys(raw, c, "customer_id", "customer_id"), "unknown_customers")
        st = self.settings
        return FX.classify_sales(rows, c.select("customer_id"), p.select("product_id"),
                                 s.select("store_id"), st.calendar_start, st.calendar_end, unknown)

    def _sales_rows(self, entity: str) -> DataFrame:
        return union_sources(*[conform_transactions(self._bronze(src, entity), src)
                               for src in self.sources])

    def _write_quarantine(self, quarantined: DataFrame, load: str) -> None:
        """Keep the rows that a load sets aside, before it changes the fact.

        A load that is run again after a stop replaces its own rows.  Rows that an earlier
        load set aside are not listed twice.
        """
        earlier = self.table(SILVER, "fact_quarantine")
        if earlier is not None:
            seen = earlier.filter(F.col("load") != load).select(
                F.col("transaction_id").alias("_id"), F.col("last_updated_ts").alias("_version"),
                F.col("batch").alias("_batch")).distinct()
            quarantined = quarantined.join(seen, F.col("transaction_id").eqNullSafe(F.col("_id"))
                                           & F.col("last_updated_ts").eqNullSafe(F.col("_version"))
                                           & (F.col("batch") == F.col("_batch")), "left_anti")
        rows = self._persist(quarantined.withColumn("load", F.lit(load)), "quarantine_batch")
        self.store.append_partition(rows, SILVER, "fact_quarantine", "batch", "load",
                                    comment=TABLE_DESCRIPTIONS["fact_quarantine"])

    # silver: fact ------------------------------------------------------------------
    def load_history(self) -> DataFrame:
        """Full load: newest version per sale, quarantine, gate, partitioned write.

        Sales are written once, laid out like the fact and apart from those set aside.  When they have
        passed the gates, their folder becomes the fact.
        """
        rows = self._sales_rows("sales_historical")
        classified = self._classify(FX.newest_of_history(rows), rows)
        # sales set aside may have any date, so they aren't parted by it
        day = F.when(F.col("reason").isNull(), F.col("transaction_date"))
        classified = self.store.replace(classified.withColumn("transaction_date", day), WORK, "history_classified",
                                        partition_by=["reason", "transaction_date"], sort_by=["transaction_id"])
        clean = FX.clean_rows(classified)
        enforce(gate_report(clean, FX.fact_gates(self.min_rows, deduplicated=True)))
        self._write_quarantine(FX.quarantined_rows(classified, "history", "customer_id"), "history")
        return self.store.replace_by_part(SILVER, "fact_sales", (WORK, "history_classified"), f"reason={NULL_PARTITION}",
                                          comment=TABLE_DESCRIPTIONS["fact_sales"]).select(*S.SALES_COLUMNS)

    def load_increment(self, since: datetime | None = None) -> DataFrame | None:
        """Merge the daily rows past the stored fact's watermark, newer version wins.

        Returns the merged fact, or None when no row passes the watermark (nothing is
        written then).  The watermark is read first and passed as a literal, so the
        filter reaches the scans.  ``since`` takes its place to bring in late rows that an
        earlier load dropped; rows merged before change nothing.
        """
        return self._merge_sales(*self._arrived(since))

    def _arrived(self, since: datetime | None = None) -> tuple[datetime | None, DataFrame]:
        """The watermark, and the landed daily rows past it."""
        watermark = since or high_watermark_value(self.table(SILVER, "fact_sales"), "last_updated_ts")
        after = filter_after_watermark(self._sales_rows("sales_incremental"), "last_updated_ts", watermark)
        return watermark, self._persist(after, "daily_after_watermark")

    def _merge_sales(self, watermark: datetime | None, after: DataFrame) -> DataFrame | None:
        current = self.table(SILVER, "fact_sales")
        if current is not None:
            current = current.select(*S.SALES_COLUMNS)
        if after.isEmpty():
            return None
        newest = FX.newest_per_transaction(after)
        classified = self._persist(self._classify(newest, after), "daily_classified")
        clean = FX.clean_rows(classified)
        enforce(gate_report(clean, FX.fact_gates(deduplicated=True)))
        load = self._load_name(after, watermark)
        self._write_quarantine(FX.quarantined_rows(classified, "daily", "customer_id"), load)
        changes = self._record_changes(merge_changes(current, clean, "transaction_id", "last_updated_ts"), load)
        self._record_touched_months(changes)
        return apply_changes(self.store, current, changes)

    @staticmethod
    def _load_name(rows: DataFrame, watermark: datetime | None) -> str:
        """Name a load by where it starts and by what it brings.

        A load that is run again after a stop has the same name; one with other files has another,
        even from the same watermark.
        """
        held = rows.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*rows.columns)).alias("digest")).first()
        start = f"after {watermark:%Y%m%d %H%M%S}" if watermark else "first"
        return f"{start} {held.n} {held.digest % (1 << 64):016x}"

    def _record_changes(self, changes: DataFrame, load: str) -> DataFrame:
        """Keep what a load changes in the fact beside it, before the fact is rewritten.

        Copies of the fact elsewhere follow it by these rows.  A load without changes adds none.  A
        load that stopped must be run again on the same files before others are loaded, as its
        changes are listed already.
        """
        changes = self._persist(changes, "changes")
        self.store.append_partition(changes.withColumn("load", F.lit(load)), SILVER, "fact_changes", "load",
                                    comment=TABLE_DESCRIPTIONS["fact_changes"])
        return changes

    def _record_touched_months(self, changes: DataFrame) -> None:
        """Keep the months that a load changes, so that gold can be rewritten for these only.

        Months of earlier loads stay listed until the gold tables have caught up with them.
        """
        months = changes.select(F.year("transaction_date").alias("year"), F.month("transaction_date").alias("month"))
        earlier = self.table(WORK, "touched_months")
        if earlier is not None:
            months = months.unionByName(earlier.filter(~F.col("in_gold")).select("year", "month"))
        self.store.replace(months.distinct().withColumn("in_gold", F.lit(False)), WORK, "touched_months",
                           durable=True)

    def touched_months(self) -> list[tuple[int, int]]:
        """(year, month) pairs touched since gold was last up to date; at most one per calendar month."""
        df = self.table(WORK, "touched_months")
        return [] if df is None else [(r["year"], r["month"]) for r in df.collect()]

    def _gold_caught_up(self) -> None:
        months = self.table(WORK, "touched_months")
        if months is not None:
            self.store.replace(months.withColumn("in_gold", F.lit(True)), WORK, "touched_months", durable=True)

    def refresh_monthly_touched(self) -> DataFrame:
        """Recompute the monthly KPI table for the months touched since it was up to date.

        Only those months' fact partitions are read (the predicate is on the partition
        column, so the scan is pruned); the small KPI table keeps its other months and
        is rewritten.  Returns the recomputed rows.
        """
        keys = [y * 100 + m for y, m in self.touched_months()]
        month_key = F.year("transaction_date") * 100 + F.month("transaction_date")
        fact = (self.table(SILVER, "fact_sales").select(*S.SALES_COLUMNS)
                .filter(month_key.isin(keys)))
        c, p, s = self._dims()
        # the fact holds only sales whose keys are in the dimensions, and only categories are needed of these
        sales = denormalize_sales(fact, c.select("customer_id"), p.select("product_id", "category"), s.select("store_id"),
                                  self.table(SILVER, "dim_date"), keys_checked=True)
        fresh = self._persist(kpis.monthly_from_stored(sales), "monthly_touched")
        stored = self.table(GOLD, "monthly_revenue_by_category")
        kept = stored.filter(~(F.col("year") * 100 + F.col("month")).isin(keys))
        self.store.replace(kept.unionByName(fresh), GOLD, "monthly_revenue_by_category",
                           comment=TABLE_DESCRIPTIONS["monthly_revenue_by_category"],
                           durable=True)
        self._gold_caught_up()
        return fresh

    # gold --------------------------------------------------------------------------
    def build_wide(self) -> DataFrame:
        c, p, s = self._dims()
        fact = self.table(SILVER, "fact_sales").select(*S.SALES_COLUMNS)
        wide = denormalize_sales(fact, c, p, s, self.table(SILVER, "dim_date"))
        return self.store.replace(wide, GOLD, "denormalized_sales",
                                  comment=TABLE_DESCRIPTIONS["denormalized_sales"],
                                  column_comments=WIDE_COLUMN_DESCRIPTIONS)

    def build_kpis(self) -> dict[str, DataFrame]:
        sales = self.table(GOLD, "denormalized_sales")
        out = {}
        for name, build in (("monthly_revenue_by_category", kpis.monthly_from_stored),
                            ("store_performance", kpis.store_performance),
                            ("customer_segment_summary", kpis.customer_segment_summary)):
            out[name] = self.store.replace(build(sales), GOLD, name,
                                           comment=TABLE_DESCRIPTIONS[name])
        self._gold_caught_up()
        return out

    def publish_views(self) -> dict[str, DataFrame]:
        """The gold report views, unmaterialised, over the stored gold tables."""
        from kirana.operators import reports as R
        from kirana.sources.store import publish_view
        sales = self.table(GOLD, "denormalized_sales")
        monthly = self.table(GOLD, "monthly_revenue_by_category")
        views = {"v_kpi_summary": R.kpi_summary(sales),
                 "v_revenue_trend": R.revenue_trend(monthly),
                 "v_top_products": R.top_products(sales),
                 "v_category_mix": R.category_mix(sales)}
        return {name: publish_view(df, name) for name, df in views.items()}

    # taking back a load ------------------------------------------------------------
    def _last_load(self) -> tuple[str, list[str]]:
        """How far the last daily load came, and the names of the loads before it."""
        stored = self.table(BEFORE_LOAD, "last_load")
        return ("none", []) if stored is None else tuple(stored.first())

    def _mark_load(self, state: str, earlier: Sequence[str] = ()) -> None:
        self.store.replace(self.spark.createDataFrame([(state, list(earlier))], "state string, earlier array<string>"),
                           BEFORE_LOAD, "last_load", durable=True)

    def _loads(self) -> list[str]:
        """Names of the loads that changed the fact or set rows aside; a handful for each day."""
        tables = [self.table(SILVER, name) for name in ("fact_changes", "fact_quarantine")]
        return sorted({r[0] for t in tables if t is not None for r in t.select("load").distinct().collect()})

    def _begin_load(self, arrived: DataFrame) -> None:
        """Keep what a daily load is about to change, unless it goes on with the one before.

        Of the fact nothing is copied, as ``fact_changes`` holds the old values.  A load that is run
        again after a stop goes on with itself, and one that brings no sales with the last that did.
        """
        state, _ = self._last_load()
        if state == "running" or (state == "done" and arrived.isEmpty()):
            return
        if any(self.table(SILVER, name) is None for name in self._UPSERTED):
            return  # the first load of all has nothing before it
        self._mark_load("none")
        for name in self._UPSERTED:
            self.store.replace(self.table(SILVER, name), BEFORE_LOAD, name)
        self._mark_load("running", self._loads())

    def _end_load(self) -> None:
        state, earlier = self._last_load()
        if state == "running":
            self._mark_load("done", earlier)

    def undo_daily_load(self) -> DataFrame:
        """Take back the last ``daily_refresh`` and all loads since; returns the fact.

        Fact, quarantine, dimensions and gold are as before it.  Bronze stays as landed, and the raw
        files aren't read.  Only the days that the load touched are rewritten in the fact.  The load's
        rows leave ``fact_changes`` too: a copy of the fact that has followed them must take them back
        before.  With nothing to take back, nothing changes.  After a stop, run it again.
        """
        state, earlier = self._last_load()
        if state != "none":
            self._mark_load("running", earlier)
            for name in self._UPSERTED:
                self.store.replace(self.table(BEFORE_LOAD, name), SILVER, name, comment=TABLE_DESCRIPTIONS[name],
                                   durable=True)
            self._take_back([load for load in self._loads() if load not in earlier])
            self.build_wide()
            self.build_kpis()
            self._mark_load("none")
        return self.table(SILVER, "fact_sales").select(*S.SALES_COLUMNS)

    def _take_back(self, loads: list[str]) -> None:
        """Undo loads in the fact, and only then forget their changes and the rows they set aside."""
        changes = self.table(SILVER, "fact_changes")
        if changes is not None and loads:
            undone = taken_back(changes.filter(F.col("load").isin(loads)).drop("load"), "transaction_id", "last_updated_ts")
            apply_changes(self.store, self.table(SILVER, "fact_sales").select(*S.SALES_COLUMNS),
                          self._persist(undone, "changes_taken_back"))
        for name, partition in (("fact_quarantine", {"batch": "daily"}), ("fact_changes", {})):
            stored = self.table(SILVER, name)
            held = set() if stored is None else {r[0] for r in stored.select("load").distinct().collect()}
            for load in sorted(held.intersection(loads)):
                self.store.empty_partition(SILVER, name, **partition, load=load)

    # erasure -----------------------------------------------------------------------
    def erase_customers(self, ids: DataFrame) -> DataFrame:
        """Remove every row of the customers listed in ``customer_id`` of ``ids`` from all layers.

        Of the fact only days with such sales are rewritten.  The KPI tables then follow the sales
        that are left.  Returns (table_name, rows_removed, rows_left).  Ids found nowhere change
        nothing.  Copies under ``_staging`` and ``_work`` hold old rows until they are deleted by hand.
        """
        ids = self._persist(ids.select(F.col("customer_id").alias("_id")).filter("_id is not null").distinct(), "erased")
        bronze = [(BRONZE, e.bronze_table, "cust_no" if e.source_system == S.ACQUIRED else "customer_id")
                  for e in self.manifest if e.entity == "customers" or e.entity.startswith("sales")]
        silver = [(SILVER, name, "customer_id") for name in ("dim_customer", "fact_sales", "fact_quarantine")]
        kept_apart = [(SILVER, "fact_changes", "customer_id"), (SILVER, "customer_history", "customer_id"),
                      (BEFORE_LOAD, "dim_customer", "customer_id")]
        counts = []
        for layer, name, column in [*bronze, *silver, (GOLD, "denormalized_sales", "customer_id"), *kept_apart]:
            table = self.table(layer, name)
            removed = left = 0
            if table is not None:
                is_listed = F.col(column).cast("string") == F.col("_id")
                removed = table.join(ids, is_listed, "left_semi").count()
                left = table.count() - removed
                if removed:
                    self._remove(table, layer, name, ids, is_listed)
            if (layer, name, column) not in kept_apart:
                counts.append((name, removed, left))
        self.build_kpis()
        return self.spark.createDataFrame(counts, "table_name string, rows_removed long, rows_left long")

    def _remove(self, table: DataFrame, layer: str, name: str, ids: DataFrame, is_listed: Column) -> None:
        """Rewrite a table without the listed rows; of the fact, only the days that have some."""
        kept = table.join(ids, is_listed, "left_anti")
        if name == "fact_sales":
            hit = table.join(ids, is_listed, "left_semi").select("transaction_date").distinct()
            days = sorted(r[0] for r in hit.collect())
            in_place, moved = not_matching_parts(table.filter(F.col("transaction_date").isin(days)), "customer_id",
                                                 ids.withColumnRenamed("_id", "customer_id"))
            self.store.replace_days(moved, layer, name, "transaction_date", days, in_place, sort_by=["transaction_id"])
            return
        partitions = {"fact_quarantine": ["batch", "load"], "fact_changes": ["load"]}.get(name, [])
        self.store.replace(kept, layer, name, partition_by=partitions, comment=TABLE_DESCRIPTIONS.get(name), durable=True)

    # entry points ------------------------------------------------------------------
    def _counts(self, names: list[tuple[str, str, str]], by_name: bool = False) -> DataFrame:
        """Rows of each table, read from its folder or by its name in the catalog."""
        parts = []
        for label, layer, name in names:
            if by_name:
                listed = self.store.catalog_name(layer, name)
                df = self.spark.table(listed) if self.spark.catalog.tableExists(listed) else None
            else:
                df = self.table(layer, name)
            if df is None:  # a partitioned table without rows has no file
                df = self.spark.range(0)
            elif name == "fact_quarantine":
                df = df.filter(F.col("batch") == "history")
            parts.append(df.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
                         .select(F.lit(label).alias("table_name"), "row_count"))
        return reduce(DataFrame.unionByName, parts)

    def _landed(self) -> list[tuple[str, str, str]]:
        return [(e.bronze_table, BRONZE, e.bronze_table) for e in self.manifest]

    _UPSERTED = ("dim_customer", "dim_product", "dim_store")
    _SILVER_DIMS = [("dim_customer", SILVER, "dim_customer"), ("dim_product", SILVER, "dim_product"),
                    ("dim_store", SILVER, "dim_store"), ("dim_date", SILVER, "dim_date")]
    _GOLD = [("denormalized_sales", GOLD, "denormalized_sales"),
             ("monthly_revenue_by_category", GOLD, "monthly_revenue_by_category"),
             ("store_performance", GOLD, "store_performance"),
             ("customer_segment_summary", GOLD, "customer_segment_summary")]

    def _dimensions_and_calendar(self) -> None:
        for entity in ("customers", "products", "stores"):
            self.build_dimension(entity)
        self.build_calendar()

    def backfill(self) -> DataFrame:
        """First full load: land, dimensions, calendar, history, wide and KPI tables.

        A failing step raises and stops every later step.  Returns the rows each
        written table holds.
        """
        self._mark_load("none")  # earlier loads can't be taken back from a new history
        self.land()
        self._dimensions_and_calendar()
        self.load_history()
        self.build_wide()
        self.build_kpis()
        return self._counts(self._backfilled())

    def _backfilled(self) -> list[tuple[str, str, str]]:
        return (self._landed() + self._SILVER_DIMS + [("fact_sales", SILVER, "fact_sales"),
                                                      ("fact_quarantine", SILVER, "fact_quarantine")] + self._GOLD)

    def catalog_counts(self) -> DataFrame:
        """Rows found under the catalog name of every table that a backfill writes."""
        return self._counts(self._backfilled(), by_name=True)

    def daily_refresh(self) -> DataFrame:
        """Daily run after a backfill: land, upsert dimensions, merge the increment past
        the watermark, rebuild gold.  Rerunning on the same inputs changes nothing but
        run times; with no row past the watermark the fact is not rewritten.
        ``undo_daily_load`` takes it back."""
        self.land()
        watermark, arrived = self._arrived()
        self._begin_load(arrived)
        self._dimensions_and_calendar()
        self._merge_sales(watermark, arrived)
        self.build_wide()
        self.build_kpis()
        self._end_load()
        return self._counts(self._landed() + self._SILVER_DIMS
                            + [("fact_sales", SILVER, "fact_sales")] + self._GOLD)
