"""Define dashboard filters and apply them to sales data."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, year

from flatledger.sales import parse_calendar_sales
from flatledger.sources.inputs import read_snapshot


@dataclass(frozen=True)
class Selection:
    """Year slicer and cross-filter values. An empty filter matches all rows."""

    years: Sequence[int] = ()
    flat_types: Sequence[str] = ()
    regions: Sequence[str] = ()

    def sales(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read sales from the current snapshot, pushing down the year and flat type filters."""
        snapshot = _filter_by_values(
            read_snapshot(spark, data_dir), col("flat_type"), self.flat_types
        )
        if not self.years:
            return parse_calendar_sales(snapshot)
        return _filter_by_values(
            parse_calendar_sales(snapshot, *self._span()), col("year"), self.years
        )

    def fact_rows(self, fact: DataFrame) -> DataFrame:
        """Filter a fact table by year and flat type, with a date range to enable file skipping."""
        if self.years:
            fact = _filter_by_values(fact, year("date"), self.years)
            fact = fact.filter(col("date").between(*self._span()))
        return _filter_by_values(fact, col("flat_type"), self.flat_types)

    def in_regions(self, df: DataFrame) -> DataFrame:
        """Filter rows to the selected ``region`` values."""
        return _filter_by_values(df, col("region"), self.regions)

    def _span(self) -> tuple[date, date]:
        return date(min(self.years), 1, 1), date(max(self.years), 12, 31)


NO_FILTERS = Selection()


def _filter_by_values(df: DataFrame, column: Column, values: Sequence) -> DataFrame:
    return df.filter(column.isin(*values)) if values else df
