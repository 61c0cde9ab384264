"""Each security's last daily prices, kept from run to run.

A run reads few days before its cutoff. A security that traded on none of them, as after a weekend, would have no
earlier price to compare with. So every run stores the last daily row of each security, up to the day before those
that the next run reads again, and the next run puts these rows before its own.

A stored set is named by its run, that run's cutoff and the last day it covers. It counts until a later run starts
at or before that day, since that run may have found other prices. Where no set reaches up to the days a run
reads, the run reads the days in between too, so a lost set costs time but no price.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailybars.columns import BarColumns
from dailybars.sinks.markers import create_marker, read_marker
from dailybars.sources.files import matching_files

BARS = BarColumns()


@dataclass(frozen=True)
class StoredPrices:
    """A stored set: when its run started, that run's cutoff and the last day covered."""

    run: str
    cutoff: str
    through: str

    @property
    def name(self) -> str:
        return f"{self.run}_{self.cutoff}_{self.through}"


def find_last_prices(spark: SparkSession, folder: str, before: str) -> StoredPrices | None:
    """The set that covers most days before ``before``. Only the names of sets, one for each run, are listed."""
    sets = [StoredPrices(*path.rpartition("/")[2].split("_")) for path in matching_files(spark, f"{folder}/*_*_*")]
    valid = [s for s in sets if s.through < before and not any(r.run > s.run and r.cutoff <= s.through for r in sets)]
    return max(valid, key=lambda s: (s.through, s.run), default=None)


def days_between(first: str, last: str) -> list[str]:
    """All days from ``first`` through ``last``."""
    start, end = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    return [(start + dt.timedelta(days=i)).isoformat() for i in range((end - start).days + 1)]


def with_last_prices(daily: DataFrame, folder: str, stored: StoredPrices | None, cols: BarColumns = BARS) -> DataFrame:
    """``daily`` with one earlier row for each security of the stored set. The set settles all days it covers."""
    if stored is None:
        return daily
    spark = daily.sparkSession
    earlier = spark.read.schema(daily.schema).parquet(read_marker(spark, f"{folder}/{stored.name}"))
    return daily.where(F.col(cols.date) > stored.through).unionByName(earlier)


def store_last_prices(daily: DataFrame, folder: str, stored: StoredPrices, cols: BarColumns = BARS) -> None:
    """Store each security's last row of ``daily`` up to the day that ``stored`` names."""
    path = f"{folder}/rows/{uuid.uuid4().hex}"
    row = F.struct(*daily.columns)
    (daily.where(F.col(cols.date) <= stored.through).groupBy(cols.isin).agg(F.max_by(row, cols.date).alias("row"))
     .select("row.*").write.parquet(path))
    create_marker(daily.sparkSession, f"{folder}/{stored.name}", path)  # from here on the set can be found
