"""Full and incremental refresh of the fact table from the main table."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flatledger.sources.tables import LoadedTable
from flatledger.warehouse.clean import clean_transactions
from flatledger.warehouse.fact import SNAPSHOT_LOAD, DimensionKeys, fact_rows


class FullRefreshNeeded(RuntimeError):
    """Raised when the fact table contains stale rows that an incremental refresh cannot fix."""


class Coverage(NamedTuple):
    """The source state a fact table was built from, stored with its rows as the load label."""

    main_load: str
    run_day: date
    lookups: str

    @classmethod
    def of(cls, label: str) -> "Coverage":
        """Parse a string produced by :meth:`label`."""
        main_load, run_day, lookup_fingerprint = label.split("_")
        return cls(main_load, date.fromisoformat(run_day), lookup_fingerprint)

    def label(self) -> str:
        """Serialize to a load label. Labels sort in order of increasing coverage."""
        return f"{self.main_load}_{self.run_day}_{self.lookups}"


@dataclass(frozen=True)
class FactRefresh:
    """A single refresh of the ``fact`` table from the current loads of the ``main`` table."""

    fact: LoadedTable
    main: LoadedTable
    keys: DimensionKeys
    run_day: date
    strict: bool = False

    def rebuild(self) -> None:
        """Rebuild the fact table from the entire main table."""
        self.fact.replace(
            self._fact_rows(self._clean(self._loads)), self._wanted.label()
        )

    def can_extend(self) -> bool:
        """Return whether there is a fact table to append to; raise if it needs a full refresh."""
        if self.fact.loads() in ([], [SNAPSHOT_LOAD]):
            return False
        stored_coverage = self._stored()
        if stored_coverage.main_load not in self._loads:
            raise FullRefreshNeeded("the main table was rebuilt")
        if stored_coverage.run_day > self.run_day:
            raise FullRefreshNeeded(
                f"the fact table already reaches to {stored_coverage.run_day}"
            )
        if stored_coverage.lookups != self._wanted.lookups:
            raise FullRefreshNeeded("the keys of a lookup have changed")
        return True

    def extend(self) -> None:
        """Append the rows that a full refresh would add, or build the fact table if there is none.

        Only new main table loads are read. Older loads are rescanned when the run date enters a
        new month, since they may contain sales that were previously future-dated.
        """
        if not self.can_extend():
            self.rebuild()
            return
        stored_coverage = self._stored()
        num_processed_loads = self._loads.index(stored_coverage.main_load) + 1
        clean_df = self._clean(self._loads[num_processed_loads:])
        if self.run_day.replace(day=1) > stored_coverage.run_day:
            future_dated_df = self._clean(self._loads[:num_processed_loads]).filter(
                col("date") > stored_coverage.run_day
            )
            clean_df = clean_df.unionByName(future_dated_df)
        self.fact.append(self._fact_rows(clean_df), self._wanted.label())

    @cached_property
    def _loads(self) -> list[str]:
        return self.main.loads()

    @cached_property
    def _wanted(self) -> Coverage:
        return Coverage(
            max(self._loads, default="0"), self.run_day, self.keys.fingerprint
        )

    def _stored(self) -> Coverage:
        return Coverage.of(self.fact.loads()[-1])

    def _clean(self, loads: list[str]) -> DataFrame:
        return clean_transactions(self.main.read(loads), self.strict)

    def _fact_rows(self, clean_df: DataFrame) -> DataFrame:
        return fact_rows(clean_df, self.keys, self.run_day, self.strict)
