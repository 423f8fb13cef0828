"""Backfill snapshot values that are missing because the site renamed their label."""

from functools import partial

from rooftally import schemas
from rooftally.days import Day, collect_days, build_day_filter
from rooftally.operators import details, discovery, relabelling
from rooftally.operators.listing_pages import read_listing_pages
from rooftally.operators.overview import build_district_catalog, parse_overview
from rooftally.parallel import run_concurrently
from rooftally.sources.inputs import Inputs
from rooftally.sources.scratch import materialize
from rooftally.sources.warehouse import Warehouse


class LabelBackfill:
    """Job that writes detected label renames, unmatched labels and backfilled copies of the snapshots."""

    def __init__(self, warehouse: Warehouse):
        self.renames = warehouse.flat("label_renames", relabelling.RENAMES_SCHEMA)
        self.unmatched = warehouse.flat(
            "unmatched_labels", relabelling.UNMATCHED_LABELS_SCHEMA
        )
        self.filled = warehouse.by_day(
            "filled_snapshots", relabelling.FILLED_LISTINGS_SCHEMA
        )

    def run(self, inputs: Inputs) -> set[Day]:
        """Overwrite all three tables from the captured days and return those days. Pages are parsed only once."""
        overview = parse_overview(inputs.overview_pages)
        days = collect_days(build_district_catalog(overview))
        results, captures = read_listing_pages(
            inputs.listing_pages.filter(build_day_filter(days)),
            with_unknown_labels=True,
        )
        listing_ids = discovery.get_listing_ids(
            results, discovery.get_searched_bands(overview)
        )
        snapshots = materialize(
            details.filter_accepted(details.resolve_listings(listing_ids, captures))
        )

        previous_snapshots = inputs.listings.filter(
            build_day_filter(
                ({day.before for day in days} - days) & collect_days(inputs.runs)
            )
        )
        listings = snapshots.selectExpr(*schemas.LISTINGS).union(previous_snapshots)
        self.renames.replace(
            relabelling.renames(relabelling.find_fill_candidates(snapshots), listings)
        )
        label_renames = self.renames.read()
        run_concurrently(
            inputs.spark,
            partial(
                self.unmatched.replace,
                relabelling.unmatched_labels(snapshots, label_renames),
            ),
            lambda: self.filled.replace(
                relabelling.filled_snapshots(snapshots, label_renames), days
            ),
        )
        return days
