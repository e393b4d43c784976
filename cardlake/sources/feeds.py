"""Readers for the raw feeds a card-and-loan warehouse receives.

A feed folder holds one Parquet table per feed, already read under its declared
schema (unparseable records keep their text in ``_corrupt_record``). Reads are
lazy: Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_NAMES = (
    "cardholders", "branch_offices", "card_transactions", "loan_feed",
    "change_requests", "account_closures", "billing_periods",
)


def read_feed(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    """One feed table of ``feed_dir`` by name."""
    return spark.read.parquet(f"{feed_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Feeds:
    """Lazy handles on the feeds of one folder."""

    spark: SparkSession
    feed_dir: str

    def table(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.feed_dir, name)

    def state(self, *names: str) -> tuple[int, int]:
        """Number of files of the named tables and a hash of their names, sizes and times; contents are not read."""
        paths = [f"{self.feed_dir.rstrip('/')}/{name}.parquet" for name in names]
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
        return tuple(files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())

    @property
    def cardholders(self) -> DataFrame:
        return self.table("cardholders")

    @property
    def branch_offices(self) -> DataFrame:
        return self.table("branch_offices")

    @property
    def card_transactions(self) -> DataFrame:
        return self.table("card_transactions")

    @property
    def loan_feed(self) -> DataFrame:
        return self.table("loan_feed")

    @property
    def change_requests(self) -> DataFrame:
        return self.table("change_requests")

    @property
    def account_closures(self) -> DataFrame:
        return self.table("account_closures")

    @property
    def billing_periods(self) -> DataFrame:
        return self.table("billing_periods")
