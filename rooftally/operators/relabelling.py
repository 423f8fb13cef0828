"""Infer which field an unknown label maps to by comparing listings with their previous-day values.

When the site renames a label, its field becomes null. Listing attributes rarely change between days, so
the unknown label's value usually equals the previous day's value of that field.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally import schemas
from rooftally.operators.details import BASE_LABELS, TRANSACTION_LABELS
from rooftally.operators.joins import lookup_join
from rooftally.schemas import LISTING_DAY_KEY, LISTING_DAY_KEYS

# The text fields of each block, mapped to the delimiter that terminates their value.
TEXT_FIELDS = {
    "base": {"floor_band": "("} | dict.fromkeys(BASE_LABELS, "\n"),
    "transaction": {
        name: "\n" for name in TRANSACTION_LABELS if name not in schemas.TYPED_FIELDS
    },
}
_FIELDS = [name for block_fields in TEXT_FIELDS.values() for name in block_fields]

RENAMES_SCHEMA = {
    "label": "string",
    "field": "string",
    "compared": "bigint",
    "agreed": "bigint",
}
UNMATCHED_LABELS_SCHEMA = {
    "block": "string",
    "label": "string",
    "row_count": "bigint",
    "first_seen": "date",
}
FILLED_LISTINGS_SCHEMA = schemas.LISTINGS | {"filled_from": "map<string, string>"}


def find_fill_candidates(snapshots: DataFrame) -> DataFrame:
    """Return a candidate ``value`` for each pair of unknown label and null field in the same row and block."""
    fields_sql = ", ".join(
        f"struct('{block}' AS of_block, '{name}' AS field, '{delimiter}' AS stop, {name} IS NULL AS is_null)"
        for block, delimiters in TEXT_FIELDS.items()
        for name, delimiter in delimiters.items()
    )
    return (
        snapshots.selectExpr(
            *LISTING_DAY_KEYS,
            f"array({fields_sql}) AS fields",
            "inline(unknown_labels)",
        )
        .selectExpr(
            "*",
            "inline(filter(fields, each -> each.is_null AND each.of_block = block))",
        )
        .selectExpr(
            *LISTING_DAY_KEYS,
            "label",
            "field",
            "substring_index(piece, stop, 1) AS value",
        )
    )


def renames(candidates: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the label-field pairs whose candidates match over half of the previous day's non-null values.

    ``candidates`` is the output of :func:`find_fill_candidates`.
    """
    previous_day = listings.selectExpr(
        "listing_id", "city", "snapshot_date + 1 AS snapshot_date", *_FIELDS
    ).distinct()
    compared = candidates.join(previous_day, LISTING_DAY_KEY).withColumn(
        "was", _get_field_value("field")
    )
    match_counts = compared.groupBy("label", "field").agg(
        F.expr("count(was) AS compared"), F.expr("count_if(was = value) AS agreed")
    )
    return match_counts.filter("2 * agreed > compared")


def unmatched_labels(snapshots: DataFrame, label_renames: DataFrame) -> DataFrame:
    """Return the unknown labels that map to no field and need manual review."""
    labels = snapshots.selectExpr("snapshot_date", "inline(unknown_labels)").groupBy(
        "block", "label"
    )
    label_counts = labels.agg(
        F.count("*").alias("row_count"), F.min("snapshot_date").alias("first_seen")
    )
    block = F.when(F.col("field").isin(*TEXT_FIELDS["base"]), "base").otherwise(
        "transaction"
    )
    return label_counts.join(
        label_renames.withColumn("block", block), ["block", "label"], "anti"
    )


def filled_snapshots(snapshots: DataFrame, label_renames: DataFrame) -> DataFrame:
    """Fill null fields using the mappings from :func:`renames`, leaving all other values unchanged.

    If several labels apply, the one with the most matches is used, with ties broken by ascending label.
    ``filled_from`` maps each filled field to its source label.
    """
    best_match = F.expr("min((-agreed, label, value)) AS best")
    matches = lookup_join(
        find_fill_candidates(snapshots), label_renames, ["label", "field"]
    ).repartition(*LISTING_DAY_KEY)
    matches = matches.groupBy(*LISTING_DAY_KEY, "field").agg(best_match)
    fills = matches.groupBy(LISTING_DAY_KEY).agg(
        F.expr("map_from_entries(collect_list((field, best))) AS fills")
    )
    return snapshots.join(fills, LISTING_DAY_KEY, "left").withColumns(
        {name: F.expr(f"coalesce({name}, fills['{name}'].value)") for name in _FIELDS}
        | {
            "filled_from": F.expr(
                "transform_values(fills, (field, best) -> best.label)"
            )
        }
    )


def get_filled_values(filled: DataFrame, label_renames: DataFrame) -> DataFrame:
    """Return one row per field filled by :func:`filled_snapshots`, with its value and its label's match counts."""
    fills = filled.selectExpr("*", "explode(filled_from) AS (field, label)")
    values = fills.select(
        *LISTING_DAY_KEYS, "field", "label", _get_field_value("field").alias("value")
    )
    values = lookup_join(values, label_renames, ["label", "field"])
    return values.select(
        *LISTING_DAY_KEYS, "field", "label", "value", "compared", "agreed"
    )


def _get_field_value(field_col: str) -> Column:
    return F.expr(
        f"CASE {field_col} "
        + " ".join(f"WHEN '{name}' THEN {name}" for name in _FIELDS)
        + " END"
    )
