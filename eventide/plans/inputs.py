"""Locating and decoding the inputs of the jobs.

All jobs read one folder of Parquet tables: ``purchase_messages`` and ``view_messages``
(hub envelopes), ``payload_samples`` (the sample documents that fix the payload schemas),
``territory_file`` (lines of the territory files), ``purchase_ledger`` and
``buyer_last_seen`` (keyed tables the upsert jobs merge into).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventide.functions.payload import decode_purchases, decode_views
from eventide.sources.messages import read_messages, table_path
from eventide.sources.samples import PURCHASE_SAMPLE, VIEW_SAMPLE, sample_schema
from eventide.sources.territories import FULL_FILE, territory_rows


class Inputs:
    """The tables of one folder, read lazily."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def path(self, name: str) -> str:
        return table_path(self.tables_dir, name)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def messages(self, name: str) -> DataFrame:
        return read_messages(self.spark, self.path(name))

    @cached_property
    def purchase_schema(self) -> StructType:
        return sample_schema(self.table("payload_samples"), PURCHASE_SAMPLE)

    @cached_property
    def view_schema(self) -> StructType:
        return sample_schema(self.table("payload_samples"), VIEW_SAMPLE)

    def purchases(self, with_local: bool = False) -> DataFrame:
        """Decoded purchase messages (batch), one row per message, repeated rows included."""
        return decode_purchases(self.messages("purchase_messages"), self.purchase_schema, with_local=with_local)

    def views(self, with_day: bool = False) -> DataFrame:
        """Decoded view messages (batch), one row per message, repeated rows included."""
        return decode_views(self.messages("view_messages"), self.view_schema, with_day=with_day)

    def territories(self, file_name: str = FULL_FILE) -> DataFrame:
        return territory_rows(self.table("territory_file"), file_name)
