"""Daily capture quality metrics: retries, gaps, coverage, and drift in the site's markup.

``results_df`` and ``details_df`` are the parsed pages from ``discovery.parse_results`` and
``details.parse_details``. ``bands_df`` is the output of ``discovery.get_searched_bands``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftally.functions.numbers import percent
from rooftally.functions.text import WHITE_SPACE, literal
from rooftally.functions.urls import SITE, build_detail_url
from rooftally.operators import discovery
from rooftally.operators.details import filter_accepted, select_best_captures
from rooftally.operators.geocoding import add_address
from rooftally.operators.joins import join_dimension, lookup_join
from rooftally.schemas import (
    LISTING_KEY,
    LISTING_DAY_KEY,
    CAPTURE_KEY,
    DAY_KEYS,
    METRIC_TYPE,
    LISTING_DAY_KEYS,
    LISTING_FIELDS,
)
from rooftally.sources.scratch import materialize


def classify_attempt_outcomes(
    results_df: DataFrame, details_df: DataFrame
) -> DataFrame:
    """Find each page's first usable attempt and classify it as ``first_try``, ``recovered`` or ``failed``."""
    captures_df = results_df.selectExpr(
        *CAPTURE_KEY, "'result_page' AS kind", "size(ids) > 0 AS usable"
    ).union(details_df.selectExpr(*CAPTURE_KEY, "'detail'", "reject_reason IS NULL"))
    return (
        captures_df.distinct()
        .groupBy(*DAY_KEYS, "url", "kind")
        .agg(
            F.count("*").alias("attempts"),
            F.expr("min(if(usable, attempt, NULL)) AS chosen_attempt"),
            F.expr("""CASE WHEN min_by(usable, attempt) THEN 'first_try'
                        WHEN bool_or(usable) THEN 'recovered'
                        ELSE 'failed' END AS outcome"""),
        )
    )


def find_unread_pages(
    results_df: DataFrame, bands_df: DataFrame, site: str = SITE
) -> DataFrame:
    """Return the expected result pages for which no capture contains an ID, with their attempt counts."""
    attempts_df = results_df.groupBy(discovery.PAGE_KEYS).agg(
        F.count_distinct("attempt").alias("attempts"),
        F.expr("bool_or(size(ids) > 0) AS is_read"),
    )
    return (
        discovery.get_expected_pages(bands_df, site)
        .join(attempts_df, discovery.PAGE_KEYS, "left")
        .filter("is_read IS NOT TRUE")
        .selectExpr(*DAY_KEYS, "url AS target", "coalesce(attempts, 0) AS attempts")
        .distinct()
    )


def build_retry_worklist(
    results_df: DataFrame,
    details_df: DataFrame,
    bands_df: DataFrame,
    cities_df: DataFrame,
    geocodes_df: DataFrame,
    site: str = SITE,
) -> DataFrame:
    """List the targets to retry: pages without IDs, IDs without a valid row, and addresses without coordinates."""
    results_df = materialize(results_df.select(*discovery.PAGE_KEYS, "attempt", "ids"))
    outcomes_df = materialize(_get_listing_outcomes(results_df, details_df, bands_df))
    listings_df = outcomes_df.filter("place IS NULL").select(
        *DAY_KEYS, build_detail_url(site).alias("target"), "attempts"
    )
    addresses_df = (
        lookup_join(
            _get_parsed_addresses(outcomes_df, cities_df),
            geocodes_df,
            ["address"],
            "left",
        )
        .filter("address IS NOT NULL AND lng IS NULL")
        .selectExpr(*DAY_KEYS, "address AS target", "attempts")
        .distinct()
    )
    pages_df, listings_df, addresses_df = (
        targets_df.selectExpr(
            *DAY_KEYS,
            f"'{kind}' AS kind",
            "target",
            "coalesce(attempts, 0) AS attempts",
        )
        for kind, targets_df in {
            "result_page": find_unread_pages(results_df, bands_df, site),
            "detail": listings_df,
            "geocode": addresses_df,
        }.items()
    )
    return pages_df.union(listings_df).union(addresses_df)


def compute_capture_funnel(
    days_df: DataFrame,
    results_df: DataFrame,
    details_df: DataFrame,
    bands_df: DataFrame,
    cities_df: DataFrame,
    geocodes_df: DataFrame,
) -> DataFrame:
    """Count each day's listings at every funnel stage: found, distinct, fetched, parsed and geocoded."""
    location_counts_df = (
        _get_listing_outcomes(results_df, details_df, bands_df)
        .groupBy(*DAY_KEYS, "place.district", "place.community")
        .agg(
            F.sum("times_seen").alias("found_count"),
            F.count("*").alias("id_count"),
            F.count_if("is_fetched").alias("fetched_count"),
            F.count("place").alias("parsed_count"),
        )
    )
    stage_cols = [
        "found_count",
        "id_count",
        "fetched_count",
        "parsed_count",
        "located_count",
    ]
    totals_df = (
        lookup_join(
            add_address(location_counts_df, cities_df),
            geocodes_df.select("address", "lng"),
            ["address"],
            "left",
        )
        .withColumn("located_count", F.expr("if(lng IS NULL, 0, parsed_count)"))
        .groupBy(DAY_KEYS)
        .agg(*[F.sum(name).alias(name) for name in stage_cols])
    )
    return (
        days_df.select(DAY_KEYS)
        .distinct()
        .join(totals_df, DAY_KEYS, "left")
        .fillna(0, stage_cols)
        .withColumn("parsed_pct", percent("parsed_count", "id_count"))
    )


def compute_coverage(
    districts_df: DataFrame, bands_df: DataFrame, results_df: DataFrame
) -> DataFrame:
    """Compare found and advertised ID counts for each band, with district totals reported as band 0.

    ``districts_df`` is the output of ``discovery.get_searched_districts``.
    """
    bands_df = materialize(bands_df)
    district_keys = [*DAY_KEYS, "position"]
    band_keys = [*DAY_KEYS, "position", "band"]
    district_pages_df = bands_df.groupBy(district_keys).agg(
        F.sum("pages_expected").alias("pages_expected")
    )
    district_totals_df = districts_df.join(
        district_pages_df, district_keys, "left"
    ).selectExpr(
        *district_keys,
        "0 AS band",
        "slug",
        "district_count AS advertised_count",
        "pages_expected",
    )
    found_counts_df = (
        discovery.sightings(results_df, bands_df)
        .withColumn("band", F.expr("explode(array(band, 0))"))
        .groupBy(band_keys)
        .agg(
            F.expr("count_if(item_no = 1) AS pages_read"),
            F.count("*").alias("found_count"),
            F.count_distinct("listing_id").alias("distinct_count"),
        )
    )
    return (
        district_totals_df.unionByName(bands_df)
        .join(found_counts_df, band_keys, "left")
        .fillna(0, ["pages_expected", "pages_read", "found_count", "distinct_count"])
        .selectExpr("*", "try_subtract(advertised_count, found_count) AS shortfall")
    )


def classify_removals(
    days_df: DataFrame, ids_df: DataFrame, details_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Classify why each of the previous day's listings is missing from a captured day's snapshot.

    Only ``delisted`` means that it was removed from the site. Otherwise either the search found it but
    its detail page failed (``page_rejected`` or ``page_missing``), or its page is valid but the search
    missed it (``search_missed``). ``stored_df`` holds the snapshots of previous days that were not captured.
    """
    captures_df = select_best_captures(details_df).select(
        *LISTING_DAY_KEYS, "attempt", "total_price", "reject_reason"
    )
    observed_df = materialize(
        ids_df.withColumn("is_found", F.lit(True)).join(
            captures_df, LISTING_DAY_KEY, "full"
        )
    )
    columns = [*LISTING_DAY_KEYS, "total_price"]
    previous_day_df = (
        filter_accepted(observed_df.filter("is_found AND attempt IS NOT NULL"))
        .select(columns)
        .union(stored_df.select(columns))
        .withColumn("snapshot_date", F.date_add("snapshot_date", 1))
        .transform(join_dimension, days_df, DAY_KEYS, "semi")
        .distinct()
    )
    cause_sql = """CASE
        WHEN is_found AND attempt IS NULL THEN 'page_missing'
        WHEN is_found THEN if(reject_reason IS NULL, NULL, 'page_rejected')
        WHEN attempt IS NOT NULL AND reject_reason IS NULL THEN 'search_missed'
        ELSE 'delisted' END AS cause"""
    return (
        previous_day_df.join(
            observed_df.drop("total_price").hint("merge"), LISTING_DAY_KEY, "left"
        )
        .selectExpr(
            *columns, cause_sql, "if(is_found, reject_reason, NULL) AS reject_reason"
        )
        .filter("cause IS NOT NULL")
    )


def build_fetch_plan(
    shown_prices_df: DataFrame, details_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Decide whether each listing needs its detail page fetched or can ``reuse`` the previous day's row.

    A row can be reused if its price matches the result page. The current day's detail pages do not affect
    the decision. They only measure its cost: ``stale_fields`` counts the fields that reuse would leave stale.
    ``shown_prices_df`` is the output of ``discovery.get_shown_prices``, and ``stored_df`` holds the
    snapshots of previous days that were not captured.
    """
    fields = [name for name in LISTING_FIELDS if name != "url"]
    struct_sql = f"struct({', '.join(fields)})"
    captures_df = select_best_captures(filter_accepted(details_df)).selectExpr(
        *LISTING_DAY_KEYS, f"{struct_sql} AS today"
    )
    discovered_df = materialize(
        shown_prices_df.join(captures_df.hint("merge"), LISTING_DAY_KEY, "left")
    )
    previous_day_df = (
        discovered_df.filter("today IS NOT NULL")
        .select(*LISTING_DAY_KEYS, "today")
        .union(stored_df.selectExpr(*LISTING_DAY_KEYS, struct_sql))
        .groupBy(*LISTING_KEY, F.expr("snapshot_date + 1 AS snapshot_date"))
        .agg(F.any_value("today").alias("yesterday"))
    )
    action_sql = """CASE WHEN yesterday IS NULL THEN 'fetch_new'
                     WHEN shown_price IS NULL THEN 'fetch_unpriced'
                     WHEN shown_price != yesterday.total_price THEN 'fetch_repriced'
                     ELSE 'reuse' END AS action"""
    change_count_sql = " + ".join(
        f"int(today.{name} IS DISTINCT FROM yesterday.{name})" for name in fields
    )
    return discovered_df.join(
        previous_day_df.hint("merge"), LISTING_DAY_KEY, "left"
    ).selectExpr(
        *LISTING_DAY_KEYS,
        "shown_price",
        "yesterday.total_price AS old_total_price",
        action_sql,
        f"if(action = 'reuse' AND today IS NOT NULL, {change_count_sql}, NULL) AS stale_fields",
    )


def compute_label_drift(blocks_df: DataFrame) -> DataFrame:
    """Compute the daily share of captures that contain each label, and its day-over-day change.

    ``blocks_df`` is the output of ``details.extract_block_labels``. A label that disappears is still reported, at 0%.
    """
    block_keys = ["city", "block"]
    label_keys = ["city", "block", "label"]
    # Nearly all pages share a few distinct label lists, so aggregate by list before exploding.
    label_lists_df = materialize(
        blocks_df.groupBy(*DAY_KEYS, "block", "labels").agg(F.count("*").alias("pages"))
    )
    trimmed_labels_sql = (
        f"transform(labels, label -> btrim(label, {literal(WHITE_SPACE)}))"
    )
    label_counts_df = (
        label_lists_df.selectExpr(
            "*", f"explode(array_distinct({trimmed_labels_sql})) AS label"
        )
        .filter("label != ''")
        .groupBy(*label_keys, "snapshot_date")
        .agg(F.sum("pages").alias("with_label"))
    )
    totals_df = label_lists_df.groupBy(*block_keys, "snapshot_date").agg(
        F.sum("pages").alias("captures")
    )
    previous_day_window = (
        Window.partitionBy(label_keys)
        .orderBy(F.unix_date("snapshot_date"))
        .rangeBetween(-1, -1)
    )
    share_change = F.col("share_pct") - F.max("share_pct").over(previous_day_window)
    return (
        label_counts_df.select(label_keys)
        .distinct()
        .join(totals_df, block_keys)
        .join(label_counts_df, [*label_keys, "snapshot_date"], "left")
        .selectExpr(
            *DAY_KEYS,
            "block",
            "label",
            "captures",
            "coalesce(with_label, 0) AS with_label",
        )
        .withColumn("share_pct", percent("with_label", "captures"))
        .withColumn("share_change", share_change.cast(METRIC_TYPE))
    )


def _get_listing_outcomes(
    results_df: DataFrame, details_df: DataFrame, bands_df: DataFrame
) -> DataFrame:
    """Return each discovered ID with its attempt count and the ``place`` from its first valid attempt, if any."""
    discovered_df = (
        discovery.sightings(results_df, bands_df)
        .groupBy(LISTING_DAY_KEY)
        .agg(F.count("*").alias("times_seen"))
    )
    attempts_df = details_df.groupBy(LISTING_DAY_KEY).agg(
        F.expr("count(DISTINCT attempt) AS attempts"),
        F.bool_or("has_body").alias("is_fetched"),
        F.expr(
            "min_by(struct(district, community), if(reject_reason IS NULL, attempt, NULL)) AS place"
        ),
    )
    return discovered_df.join(attempts_df.hint("merge"), LISTING_DAY_KEY, "left")


def _get_parsed_addresses(outcomes_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    locations_df = (
        outcomes_df.filter("place IS NOT NULL").select(*DAY_KEYS, "place.*").distinct()
    )
    return add_address(locations_df, cities_df)
