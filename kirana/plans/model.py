"""The sales model over one raw export folder, as lazily assembled DataFrames.

``SalesModel`` wires the operators into the lakehouse's tables -- dimensions,
calendar, the history fact, the daily increment merged into it and the wide table S
-- without writing anything: each property is a logical plan that Catalyst optimises
as a whole, pruning columns and pushing filters into the Parquet scans.  Jobs that
persist tables (``kirana.plans.jobs``) run the same operators step by step.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana import schemas as S
from kirana.functions.temporal import ntz_literal
from kirana.operators import dimensions as D
from kirana.operators import facts as FX
from kirana.operators import kpis
from kirana.operators.conform import conform_source, conform_transactions, union_sources
from kirana.operators.merge import (
    filter_after_watermark, high_watermark, high_watermark_value, upsert_newer_wins,
)
from kirana.operators.quality import orphan_keys
from kirana.operators.star import CUSTOMER_ATTRIBUTES, PRODUCT_ATTRIBUTES, STORE_ATTRIBUTES, denormalize_sales
from kirana.settings import new_warehouse, shared_dir
from kirana.sources.raw import RawTables
from kirana.sources.store import COMPRESSION

#: What deduplication, quarantine and merging need of a sale.
LOAD_COLUMNS = ("transaction_id", "customer_id", "product_id", "store_id", "last_updated_ts", "transaction_date")


@dataclass(frozen=True)
class ModelSettings:
    """Parameters of the load: calendar range, fiscal year start and the run time."""

    calendar_start: dt.date = D.CALENDAR_START
    calendar_end: dt.date = D.CALENDAR_END
    fiscal_start_month: int = D.FISCAL_START_MONTH
    run_time: dt.datetime | None = field(default=None)

    def run_time_col(self) -> Column:
        if self.run_time is None:
            return F.current_timestamp()
        return F.lit(self.run_time).cast("timestamp")


class SalesModel:
    """Lakehouse tables over the raw tables in ``raw_dir``, assembled on demand.

    Tables that later steps read more than once -- the dimensions, the classified
    history and daily batches and the merged fact -- are materialised with a reliable
    ``checkpoint()`` into the session's shared checkpoint folder when first used, so
    each is computed once and the plans above them stay small; the watermark is read
    as a value and passed as a literal, which reaches the scans.  With
    ``materialize=False`` everything stays one lazy plan.

    ``columns`` names the columns of S that are wanted.  Sales then carry these and what the
    load itself needs (``LOAD_COLUMNS``), from the raw scan on, and so do the dimensions unless
    ``whole_dimensions`` is set.
    """

    def __init__(self, spark: SparkSession, raw_dir: str,
                 settings: ModelSettings | None = None, materialize: bool = True,
                 columns: Sequence[str] | None = None, whole_dimensions: bool = True):
        self.spark = spark
        self.raw = RawTables(spark, raw_dir)
        self.settings = settings or ModelSettings()
        self.materialize = materialize
        self.columns = S.WIDE_COLUMNS if columns is None else tuple(columns)
        self.whole_dimensions = whole_dimensions
        if materialize:
            shared_dir(spark)

    def _keep(self, df: DataFrame) -> DataFrame:
        """Write an intermediate once as Parquet, so that later scans read only what they need."""
        if not self.materialize:
            return df
        path = new_warehouse(self.spark, "model")
        df.write.option("compression", COMPRESSION).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    # conformed source rows -------------------------------------------------------
    def _entity_rows(self, entity: str) -> DataFrame:
        parts = [conform_source(self.raw.read(S.manifest_entry(src, entity).table), src,
                                entity) for src in S.SOURCES]
        return union_sources(*parts)

    def _sales_rows(self, entity: str) -> DataFrame:
        parts = [conform_transactions(self.raw.read(S.manifest_entry(src, entity).table),
                                      src) for src in S.SOURCES]
        wanted = {*self.columns, *LOAD_COLUMNS}
        return union_sources(*parts).select(*[c for c in S.SALES_COLUMNS if c in wanted])

    @cached_property
    def customer_rows(self) -> DataFrame:
        return self._entity_rows("customers")

    @cached_property
    def product_rows(self) -> DataFrame:
        return self._entity_rows("products")

    @cached_property
    def store_rows(self) -> DataFrame:
        return self._entity_rows("stores")

    @cached_property
    def history_rows(self) -> DataFrame:
        """Every conformed raw history row of both companies, repeats included."""
        return self._sales_rows("sales_historical")

    @cached_property
    def daily_rows(self) -> DataFrame:
        """Every conformed raw daily row of both companies, repeats included."""
        return self._sales_rows("sales_incremental")

    # dimensions ------------------------------------------------------------------
    def _dimension(self, df: DataFrame, attributes: dict[str, str]) -> DataFrame:
        """A stored dimension with its key (the first of ``attributes``) and the columns wanted in S."""
        if not self.whole_dimensions:
            key = next(iter(attributes))
            df = df.select(*[c for c, name in attributes.items() if c == key or name in self.columns])
        return self._keep(df)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self._dimension(D.customer_dimension(self.customer_rows, self.settings.run_time_col()), CUSTOMER_ATTRIBUTES)

    @cached_property
    def dim_product(self) -> DataFrame:
        return self._dimension(D.product_dimension(self.product_rows, self.settings.run_time_col()), PRODUCT_ATTRIBUTES)

    @cached_property
    def dim_store(self) -> DataFrame:
        return self._dimension(D.store_dimension(self.store_rows, self.settings.run_time_col()), STORE_ATTRIBUTES)

    @cached_property
    def dim_date(self) -> DataFrame:
        s = self.settings
        return D.date_dimension(self.spark, s.calendar_start, s.calendar_end,
                                s.fiscal_start_month)

    def classify(self, rows: DataFrame, raw: DataFrame | None = None) -> DataFrame:
        """``rows`` with the rule that each breaks; ``raw`` holds them and maybe others, if that is cheaper to read."""
        s = self.settings
        unknown = self._keep(orphan_keys(rows if raw is None else raw, self.dim_customer, "customer_id", "customer_id")) if self.materialize else None
        return FX.classify_sales(rows, self.dim_customer.select("customer_id"),
                                 self.dim_product.select("product_id"),
                                 self.dim_store.select("store_id"),
                                 s.calendar_start, s.calendar_end, unknown)

    # history ---------------------------------------------------------------------
    @cached_property
    def history_newest(self) -> DataFrame:
        """The newest history row per transaction, before quarantine."""
        return FX.newest_of_history(self.history_rows)

    @cached_property
    def history_classified(self) -> DataFrame:
        return self._keep(self.classify(self.history_newest, self.history_rows))

    @cached_property
    def history_fact(self) -> DataFrame:
        return FX.clean_rows(self.history_classified)

    @cached_property
    def history_quarantine(self) -> DataFrame:
        return FX.quarantined_rows(self.history_classified, "history")

    @cached_property
    def watermark(self) -> Column:
        """The history fact's greatest version: a literal once the history is
        materialised, else a scalar subquery."""
        if self.materialize:
            value = high_watermark_value(self.history_fact, "last_updated_ts")
            return ntz_literal(value)
        return high_watermark(self.history_fact, "last_updated_ts")

    # increment -------------------------------------------------------------------
    @cached_property
    def daily_after_watermark(self) -> DataFrame:
        return filter_after_watermark(self.daily_rows, "last_updated_ts", self.watermark)

    @cached_property
    def daily_newest(self) -> DataFrame:
        return FX.newest_per_transaction(self.daily_after_watermark)

    @cached_property
    def daily_classified(self) -> DataFrame:
        return self._keep(self.classify(self.daily_newest, self.daily_after_watermark))

    @cached_property
    def daily_clean(self) -> DataFrame:
        return FX.clean_rows(self.daily_classified)

    @cached_property
    def daily_quarantine(self) -> DataFrame:
        return FX.quarantined_rows(self.daily_classified, "daily")

    @cached_property
    def fact(self) -> DataFrame:
        """The sales fact after the daily merge (newer version wins)."""
        return self._keep(upsert_newer_wins(self.history_fact, self.daily_clean,
                                            "transaction_id", "last_updated_ts"))

    # gold ------------------------------------------------------------------------
    def wide(self, fact: DataFrame | None = None) -> DataFrame:
        # the model's own fact holds only sales whose keys were found in these dimensions
        return denormalize_sales(self.fact if fact is None else fact, self.dim_customer,
                                 self.dim_product, self.dim_store, self.dim_date, keys_checked=fact is None)

    @cached_property
    def sales(self) -> DataFrame:
        """S: the merged fact with current dimensions."""
        return self.wide()

    @cached_property
    def monthly(self) -> DataFrame:
        return kpis.monthly_revenue_by_category(self.sales)

    @cached_property
    def store_performance(self) -> DataFrame:
        return kpis.store_performance(self.sales)

    @cached_property
    def segments(self) -> DataFrame:
        return kpis.customer_segment_summary(self.sales)
