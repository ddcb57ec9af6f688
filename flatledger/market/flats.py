"""Entity resolution: link sales of the same flat when the source has no flat identifier.

Sales can be linked only if they share a match key (``kind``): the same address, flat type, area,
storey band, design and lease start, after normalising spellings, typos and storey bands. A match
key may still cover several flats that are indistinguishable in the register. Its sales are
assigned round-robin to the minimum number of flats such that none is resold within
``MIN_MONTHS_HELD``, so the longest-held flat always sells next. ``like_flats`` is that number.

``link_confidence`` scores the link to the previous sale: ``1 / like_flats``, with a penalty for
each design or lease start in either sale that was missing or had to be corrected.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    get,
    lag,
    lead,
    levenshtein,
    lit,
    map_from_entries,
    md5,
    mode,
    regexp_extract,
    rint,
    row_number,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
)

from flatledger.functions.measures import lease_in_years
from flatledger.functions.names import (
    plain_block,
    plain_street,
    normalise_name,
    storeys_named,
)
from flatledger.ingest.staging import build_staging_rows
from flatledger.operators.codes import join_dictionary_encoded
from flatledger.operators.copies import count_duplicates
from flatledger.operators.joins import join_lookup
from flatledger.operators.projection import with_columns_no_inline
from flatledger.operators.running import add_running_aggregates
from flatledger.operators.skew import build_hot_key_predicate
from flatledger.quality.spellings import cluster_spellings
from flatledger.sales import filter_not_null, add_sale_month
from flatledger.schemas import ADDRESS_COLUMNS
from flatledger.sources.inputs import read_snapshot
from flatledger.sources.workspace import Measured, checkpointed, measured
from flatledger.warehouse.clean import clean_transactions

MIN_MONTHS_HELD = 12
MAX_DESIGN_EDITS = 2
TYPO_FREQUENCY_RATIO = 10
# A trailing letter or number marks a design variant, as in "Model A2", and is never a typo.
DESIGN_VARIANT_PATTERN = r" \w?\d*\z"
FUZZY_MATCH_CONFIDENCE = 0.8

BLOCKING_KEYS = (*ADDRESS_COLUMNS, "flat_type", "storey_band", "floor_area_sqm")
COMPARISON_COLUMNS = ("design", "lease_start")
MATCH_KEYS = (*BLOCKING_KEYS, *COMPARISON_COLUMNS)
SALE_COLUMNS = ("unique_id", "date", "resale_price")


def link_sales(sales: DataFrame, raw_values: DataFrame) -> DataFrame:
    """Return each sale with standardized flat attributes, ``flat_id`` and ownership history.

    Sales missing ``sale_month`` or any of ``BLOCKING_KEYS`` are kept with a null ``flat_id``.
    ``raw_values`` holds the addresses and storey ranges of the same sales. It needs no ids, and is
    scanned several times.

    Sales are shuffled once by blocking key (``shape``), and all later steps are window functions
    over that partitioning. Hot keys with too many sales for one task use aggregations and joins.
    """
    addresses = measured(standardize_addresses(raw_values))
    with_address = join_dictionary_encoded(
        sales, addresses, ADDRESS_COLUMNS, values_from=raw_values
    )
    area = col("floor_area_sqm")
    is_complete = expr(" AND ".join(f"{name} IS NOT NULL" for name in BLOCKING_KEYS))
    keyed_sales = checkpointed(
        join_lookup(
            with_address,
            standardize_storey_bands(raw_values),
            ["storey_range"],
            keys_from=raw_values,
        )
        .select(
            *SALE_COLUMNS,
            "sale_month",
            "standard.*",
            normalise_name(col("flat_type")).alias("flat_type"),
            "storey_band",
            when(area > 0, rint(area)).alias("floor_area_sqm"),
            normalise_name(col("flat_model")).alias("design"),
            col("lease_commence_date").alias("lease_start"),
            (col("sale_month") / 12 + lease_in_years()).alias("lease_end"),
        )
        .withColumn("shape", when(is_complete, md5(concat_ws("|", *BLOCKING_KEYS))))
    )
    keyed_sales = keyed_sales.withColumn(
        "implied_start", _implied_lease_start(keyed_sales)
    ).drop("lease_end")
    design_typos = measured(_find_design_typos(keyed_sales))
    is_regular_key = col("shape").isNotNull()
    if (
        is_hot_key := build_hot_key_predicate(
            keyed_sales.filter(is_regular_key), ["shape"]
        )
    ) is not None:
        is_regular_key &= ~is_hot_key
    regular_sales = _resolve_flat_kind(
        _add_comparison_columns_windowed(keyed_sales.filter(is_regular_key)),
        design_typos,
        keyed_sales,
    )
    fallback_sales = checkpointed(
        _resolve_flat_kind(
            _add_comparison_columns(keyed_sales.filter(~is_regular_key)),
            design_typos,
            keyed_sales,
        )
    )

    flat_window = Window.partitionBy("shape", "flat_id").orderBy("sale_month")
    history_cols = {
        "sale_number": row_number().over(flat_window).cast("bigint"),
        "previous_date": lag("date").over(flat_window),
        "previous_price": lag("resale_price").over(flat_window),
        "months_held": (col("sale_month") - lag("sale_month").over(flat_window)).cast(
            "bigint"
        ),
        "owned_until": lead("date").over(flat_window),
        "link_confidence": lag("trust").over(flat_window)
        * col("trust")
        / col("like_flats"),
    }
    link_cols = {"like_flats": col("like_flats"), **history_cols}
    masked_link_cols = {
        name: when(col("kind").isNotNull(), value) for name, value in link_cols.items()
    }
    hot_key_sales = _assign_flat_ids(
        filter_not_null(fallback_sales, "kind")
    ).withColumns(history_cols)
    return (
        _assign_flat_ids_windowed(regular_sales)
        .withColumns(masked_link_cols)
        .unionByName(hot_key_sales, allowMissingColumns=True)
        .unionByName(fallback_sales.filter("kind IS NULL"), allowMissingColumns=True)
        .select(*SALE_COLUMNS, "flat_id", *MATCH_KEYS, "like_flats", *history_cols)
    )


def standardize_addresses(sales: DataFrame) -> DataFrame:
    """Map each raw address to its canonical form in the ``standard`` column.

    Words are fuzzy-matched, but numbers must match exactly because they distinguish neighbours.
    """
    normalised_address = struct(
        normalise_name(col("town")).alias("town"),
        plain_street(col("street_name")).alias("street_name"),
        plain_block(col("block")).alias("block"),
    )
    addresses = with_columns_no_inline(
        count_duplicates(sales.select(*ADDRESS_COLUMNS)), node=normalised_address
    )
    addresses = checkpointed(
        filter_not_null(addresses, *(f"node.{name}" for name in ADDRESS_COLUMNS))
    )
    address_counts = (
        addresses.groupBy("node")
        .agg(F.sum("copies").alias("copies"))
        .selectExpr(
            "*",
            "node.block",
            "regexp_replace(node.street_name, '[^0-9]', '') AS street_number",
            "concat_ws(' ', node.town, node.street_name) AS name",
        )
    )
    clusters = cluster_spellings(address_counts, ["block", "street_number"]).select(
        "node", "standard"
    )
    return join_lookup(addresses, clusters, ["node"], "inner").select(
        *ADDRESS_COLUMNS, "standard"
    )


def standardize_storey_bands(sales: DataFrame) -> DataFrame:
    """Bucket each raw storey range by its midpoint into bands of the most common width."""
    storeys = storeys_named(col("storey_range"))
    bounds = {"low": array_min(storeys), "high": array_max(storeys)}
    ranges = filter_not_null(
        count_duplicates(sales.select("storey_range")).withColumns(bounds), "low"
    )
    widths = ranges.groupBy(expr("high - low + 1 AS width")).agg(
        F.sum("copies").alias("sales")
    )
    modal_width = widths.select(F.max(struct("sales", "width"))["width"]).scalar()
    band = expr("printf('%02d TO %02d', below + 1, below + width)")
    return (
        ranges.withColumn("width", modal_width)
        .withColumn("below", expr("floor(((low + high) / 2 - 1) / width) * width"))
        .select("storey_range", band.alias("storey_band"))
    )


def link_sales_to_flats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each snapshot row to its most likely flat and build each flat's ownership history."""
    snapshot = read_snapshot(spark, data_dir)
    return link_sales(
        add_sale_month(clean_transactions(build_staging_rows(snapshot))), snapshot
    )


def _infer_lease_start() -> Column:
    """Return the reported lease start, or the implied one if more sales in the group report it.

    Groups are defined by blocking key. A start that is null or within a year of the group's mode
    is replaced with that mode.
    """
    voted_sql = "IF(implied_start_votes > zeroifnull(lease_start_votes), implied_start, lease_start)"
    return expr(
        f"IF(abs(double({voted_sql}) - usual_lease_start) > 1, {voted_sql}, usual_lease_start)"
    )


def _deterministic_mode(column: str) -> Column:
    return mode(column, deterministic=True)


def _add_comparison_columns(sales: DataFrame) -> DataFrame:
    """Add ``likely_start`` and ``usual_design``, the modal design per blocking key and start."""

    def add_group_mode(
        df: DataFrame, source: DataFrame, keys: list[str], column: str
    ) -> DataFrame:
        modes = (
            filter_not_null(source, "shape")
            .groupBy(*keys)
            .agg(_deterministic_mode(column).alias(f"usual_{column}"))
        )
        return join_lookup(df, modes, keys, nulls_match=True, keys_from=source)

    with_votes = sales = checkpointed(sales)
    votes = measured(
        count_duplicates(filter_not_null(sales.select("shape", "lease_start"), "shape"))
    )
    for year_col in ("lease_start", "implied_start"):
        with_votes = join_lookup(
            with_votes,
            votes.renamed("shape", year_col, f"{year_col}_votes"),
            ["shape", year_col],
        )
    with_votes = add_group_mode(with_votes, sales, ["shape"], "lease_start")
    with_likely_start = checkpointed(
        with_votes.withColumn("likely_start", _infer_lease_start())
    )
    return add_group_mode(
        with_likely_start, with_likely_start, ["shape", "likely_start"], "design"
    )


def _add_comparison_columns_windowed(sales: DataFrame) -> DataFrame:
    """Single-shuffle version of :func:`_add_comparison_columns` for groups that fit in one task."""
    shape_window = Window.partitionBy("shape")
    year_window = Window.partitionBy("shape", "lease_start")
    vote_entry = expr(
        "IF(nth = 1 AND lease_start_votes > 0, (lease_start, lease_start_votes), NULL)"
    )
    votes_by_year = map_from_entries(collect_list(vote_entry).over(shape_window))
    likely_start_window = Window.partitionBy("shape", "likely_start")
    return (
        sales.repartition("shape")
        .withColumn("nth", row_number().over(year_window.orderBy("sale_month")))
        .withColumn("lease_start_votes", count("lease_start").over(year_window))
        .withColumns(
            {
                "implied_start_votes": try_element_at(
                    votes_by_year, col("implied_start")
                ),
                "usual_lease_start": _deterministic_mode("lease_start").over(
                    shape_window
                ),
            }
        )
        .withColumn("likely_start", _infer_lease_start())
        .withColumn(
            "usual_design", _deterministic_mode("design").over(likely_start_window)
        )
    )


def _resolve_flat_kind(
    df: DataFrame, design_typos: Measured, sales: DataFrame
) -> DataFrame:
    """Correct the lease start and design, then derive the match key (``kind``).

    A null design is imputed with the mode of sales with the same blocking key and lease start.
    """
    corrected_cols = {
        "design": coalesce("likely_design", "design", "usual_design"),
        "lease_start": col("likely_start"),
    }
    design_confidence, lease_confidence = (
        when(col(name) == corrected_cols[name], 1.0).otherwise(FUZZY_MATCH_CONFIDENCE)
        for name in COMPARISON_COLUMNS
    )
    match_key = md5(to_json(struct("shape", *COMPARISON_COLUMNS)))
    return (
        join_lookup(df, design_typos, ["design"], keys_from=sales)
        .withColumns({**corrected_cols, "trust": design_confidence * lease_confidence})
        .withColumn(
            "kind",
            when(expr("shape IS NOT NULL AND sale_month IS NOT NULL"), match_key),
        )
        .select(*SALE_COLUMNS, "sale_month", *MATCH_KEYS, "shape", "kind", "trust")
    )


def _find_design_typos(sales: DataFrame) -> DataFrame:
    """Map each ``design`` to its ``likely_design``: a much more frequent fuzzy match, if any.

    Candidates must account for at least 0.1% of sales, so there are at most 1,000 to compare.
    """
    design_counts = checkpointed(
        count_duplicates(filter_not_null(sales.select("design"), "design"))
    )
    is_common = col("copies") * 1000 >= design_counts.select(F.sum("copies")).scalar()
    sorted_designs = sort_array(collect_list(struct("copies", "design")), asc=False)

    def is_likely_correction(candidate: Column) -> Column:
        variant, candidate_variant = (
            regexp_extract(name, DESIGN_VARIANT_PATTERN, 0)
            for name in ("design", candidate.design)
        )
        is_similar = levenshtein("design", candidate.design, MAX_DESIGN_EDITS) >= 0
        return (
            (candidate.copies >= TYPO_FREQUENCY_RATIO * col("copies"))
            & is_similar
            & (variant == candidate_variant)
        )

    with_candidates = design_counts.withColumn(
        "common", design_counts.filter(is_common).select(sorted_designs).scalar()
    )
    best_match = get(F.filter("common", is_likely_correction), 0).design
    return with_candidates.select("design", best_match.alias("likely_design"))


def _implied_lease_start(sales: DataFrame) -> Column:
    """Derive the lease start from the remaining lease, assuming the most common lease term."""
    terms = sales.select(rint(col("lease_end") - col("lease_start")).alias("term"))
    modal_term_df = count_duplicates(filter_not_null(terms, "term")).select(
        F.max(struct("copies", "term"))["term"]
    )
    modal_term = lit(modal_term_df.first()[0]).cast("double")
    return rint(col("lease_end") - modal_term).try_cast("bigint")


def _assign_flat_ids(sales: DataFrame) -> DataFrame:
    holding_window = Window.partitionBy("kind").orderBy("sale_month")
    holding_window = holding_window.rangeBetween(1 - MIN_MONTHS_HELD, 0)
    rolling_counts = count_duplicates(sales.select("kind", "sale_month")).select(
        "kind", F.sum("copies").over(holding_window).alias("recent_buyers")
    )
    numbered_sales = add_running_aggregates(
        sales.withColumn("one", lit(1)).unionByName(
            rolling_counts, allowMissingColumns=True
        ),
        ["kind"],
        ["sale_month", "unique_id"],
        running={"turn": (F.sum, "one")},
        totals={"like_flats": (F.max, "recent_buyers")},
    )
    return filter_not_null(numbered_sales, "one").withColumn("flat_id", _flat_id())


def _assign_flat_ids_windowed(sales: DataFrame) -> DataFrame:
    """Shuffle-free version of :func:`_assign_flat_ids` for sales partitioned by ``shape``."""
    kind_window = Window.partitionBy("shape", "kind")
    holding_window = kind_window.orderBy("sale_month").rangeBetween(
        1 - MIN_MONTHS_HELD, 0
    )
    return (
        sales.withColumn(
            "turn", count("*").over(kind_window.orderBy("sale_month", "unique_id"))
        )
        .withColumn("recent_buyers", count("*").over(holding_window))
        .withColumn("like_flats", F.max("recent_buyers").over(kind_window))
        .withColumn("flat_id", _flat_id())
    )


def _flat_id() -> Column:
    return expr("concat(kind, '-', (turn - 1) % like_flats + 1)")
