"""Column roles and fixed schemas.

Operators never hard-code a column name: they take one of these frozen
dataclasses, whose defaults are the names used by the exchange's bar files
and by the published daily report.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class BarColumns:
    """Roles of the columns in an intraday bar table."""

    isin: str = "ISIN"
    mnemonic: str = "Mnemonic"
    date: str = "Date"
    time: str = "Time"
    start_price: str = "StartPrice"
    end_price: str = "EndPrice"
    min_price: str = "MinPrice"
    max_price: str = "MaxPrice"
    volume: str = "TradedVolume"

    @property
    def source_columns(self) -> list[str]:
        """The nine columns a report reads, in their configured order."""
        return [
            self.isin, self.mnemonic, self.date, self.time, self.start_price,
            self.end_price, self.min_price, self.max_price, self.volume,
        ]

    @property
    def price_columns(self) -> list[str]:
        return [self.start_price, self.end_price, self.min_price, self.max_price]


@dataclass(frozen=True)
class ReportColumns:
    """Names of the daily report's output columns.

    ``isin`` and ``date`` are applied only when a caller asks for renamed
    keys; by default the report keeps the source key names.
    """

    isin: str = "isin"
    date: str = "date"
    opening: str = "opening_price_eur"
    closing: str = "closing_price_eur"
    minimum: str = "minimum_price_eur"
    maximum: str = "maximum_price_eur"
    volume: str = "daily_traded_volume"
    change: str = "change_prev_closing_%"


@dataclass(frozen=True)
class LedgerColumns:
    """The processed-dates ledger: one row per date a run has recorded."""

    source_date: str = "source_date"
    processed_at: str = "datetime_of_processing"

    @property
    def names(self) -> list[str]:
        return [self.source_date, self.processed_at]


# Schema of an intraday bar table with the nine report columns.
BARS_DDL = (
    "ISIN string, Mnemonic string, Date string, Time string, StartPrice double, "
    "EndPrice double, MinPrice double, MaxPrice double, TradedVolume bigint"
)

# Full schema of a delivered bar row, in file order.
FULL_BAR_COLUMNS = [
    "ISIN", "Mnemonic", "SecurityDesc", "SecurityType", "Currency", "SecurityID",
    "Date", "Time", "StartPrice", "MaxPrice", "MinPrice", "EndPrice",
    "TradedVolume", "NumberOfTrades",
]

# Ledger dates are written and read as ISO text; processing times carry seconds.
LEDGER_DATE_FORMAT = "yyyy-MM-dd"
LEDGER_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
