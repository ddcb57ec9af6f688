"""Track row occurrence counts across a series of full snapshots."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    expr,
    get,
    lit,
    lower,
    map_from_entries,
    struct,
    transform,
    unhex,
    zeroifnull,
)

from flatledger import settings
from flatledger.functions.identity import may_have_hash_collision, row_hash
from flatledger.operators.copies import SummaryFunction, per_distinct_row
from flatledger.operators.projection import split_rows
from flatledger.operators.skew import repartition_by_keys
from flatledger.schemas import RAW_COLUMNS
from flatledger.sources.inputs import list_snapshot_days

MAX_COUNTERS_PER_ROW = 32


@dataclass(frozen=True)
class Snapshots:
    """Raw ``rows`` with their ``snapshot_date``, and the snapshot ``days`` in ascending order."""

    rows: DataFrame
    days: Sequence[date]

    @classmethod
    def of(cls, archive_df: DataFrame) -> "Snapshots":
        """Create a series from all snapshots in an archive."""
        return cls(archive_df, list_snapshot_days(archive_df))

    @cached_property
    def count(self) -> int:
        """The total row count across all snapshots."""
        return self.rows.count()

    def followed_by(self, snapshot_df: DataFrame) -> "Snapshots":
        """Return the series with today's snapshot appended, dated after all existing snapshots."""
        next_days = (day + timedelta(days=1) for day in self.days)
        snapshot_date = max([settings.run_day(snapshot_df.sparkSession), *next_days])
        dated_df = snapshot_df.withColumn("snapshot_date", lit(snapshot_date))
        return Snapshots(self.rows.unionByName(dated_df), [*self.days, snapshot_date])

    def on(self, days: Sequence[date]) -> "Snapshots":
        """Filter the series to the given snapshot dates."""
        return Snapshots(self.rows.filter(col("snapshot_date").isin(*days)), days)

    def day_at(self, step: Column) -> Column:
        """Return the snapshot date at a zero-based index, or null if out of range."""
        return get(self._day_list(), step)

    def step_of(self, day: Column) -> Column:
        """Return the zero-based index of a snapshot date."""
        return (array_position(self._day_list(), day) - 1).cast("int")

    def histories(
        self,
        keys: Sequence[str] = RAW_COLUMNS,
        detail: Sequence[str] = (),
        then: SummaryFunction | None = None,
    ) -> DataFrame:
        """Return one row per key with its ``history``: an array of row counts per snapshot.

        Most rows recur in every snapshot, so this lets downstream work run once, not once per day.
        See ``per_distinct_row`` for ``detail`` and ``then``.
        """
        aggregate_by_key = partial(
            per_distinct_row, self.rows, keys=keys, count=self.count
        )
        if len(self.days) <= MAX_COUNTERS_PER_ROW:
            count_exprs = ", ".join(
                f"count_if(snapshot_date = DATE'{day}')" for day in self.days
            )
            history = expr(f"CAST(array({count_exprs}) AS array<bigint>) AS history")
            return aggregate_by_key(history, detail=detail, then=then)

        counts_by_day = map_from_entries(
            collect_list(struct("snapshot_date", "copies"))
        )
        history = transform(self._day_list(), lambda day: zeroifnull(col("held")[day]))

        def build_histories(
            daily_counts_df: DataFrame, group_keys: Sequence[str]
        ) -> DataFrame:
            grouped_df = daily_counts_df.groupBy(*group_keys, *detail).agg(
                counts_by_day.alias("held")
            )
            histories_df = grouped_df.select(
                *group_keys, *detail, history.alias("history")
            )
            return then(histories_df, group_keys) if then else histories_df

        count_agg = F.count("*").alias("copies")
        return aggregate_by_key(
            count_agg, detail=[*detail, "snapshot_date"], then=build_histories
        )

    def hash_histories(self, row_histories_df: DataFrame | None = None) -> DataFrame:
        """Return :meth:`histories` by ``row_md5sum``. Passing ``row_histories_df`` reduces the shuffle."""
        if row_histories_df is not None:
            return self._summed_by_hash(row_histories_df)
        hashed_df = self.rows.select("snapshot_date", unhex(row_hash()).alias("digest"))
        histories_df = Snapshots(hashed_df, self.days).histories(["digest"])
        return histories_df.select(
            lower(F.hex("digest")).alias("row_md5sum"), "history"
        )

    def steps(self, histories_df: DataFrame) -> DataFrame:
        """Explode histories into one row per key and snapshot, with ``step`` and ``snapshot_date``.

        ``copies`` is the count in that snapshot and ``previous_copies`` the count in the previous one.
        ``new_copies`` is the amount by which the count exceeds the maximum over earlier snapshots.
        """
        previous_max = "coalesce(array_max(slice(history, 1, step)), 0)"
        new_copies = (
            f"IF(copies > previous_copies, greatest(copies - {previous_max}, 0), 0)"
        )
        return (
            histories_df.selectExpr("*", "posexplode(history) AS (step, copies)")
            .selectExpr("*", "coalesce(get(history, step - 1), 0) AS previous_copies")
            .withColumns(
                {
                    "snapshot_date": self.day_at(col("step")),
                    "new_copies": expr(new_copies),
                }
            )
        )

    def _summed_by_hash(self, histories_df: DataFrame) -> DataFrame:
        possible_collisions_df, collision_free_df = (
            split_df.select(row_hash().alias("row_md5sum"), "history")
            for split_df in split_rows(histories_df, may_have_hash_collision())
        )
        history_sum_expr = f"""reduce(collect_list(history), array_repeat(0L, {len(self.days)}),
                        (sums, copies) -> zip_with(sums, copies, (a, b) -> a + b)) AS history"""
        grouped_by_hash = repartition_by_keys(
            possible_collisions_df, ["row_md5sum"], self.count
        ).groupBy("row_md5sum")
        return collision_free_df.unionByName(
            grouped_by_hash.agg(expr(history_sum_expr))
        )

    def _day_list(self) -> Column:
        literals = ", ".join(f"DATE'{day}'" for day in self.days)
        return expr(f"CAST(array({literals}) AS array<date>)")
