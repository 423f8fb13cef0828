"""Pure-Python reference implementation of community name grouping."""

import unicodedata
from collections import defaultdict

from tests.support.tables import read_table


def reference_community_spellings(input_dir: str) -> list[dict]:
    listing_ids_by_community = defaultdict(set)
    for row in read_table(input_dir, "listings"):
        listing_ids_by_community[row["city"], row["district"], row["community"]].add(
            row["listing_id"]
        )

    def normalize_name(name: str) -> str:
        normalized = unicodedata.normalize("NFKC", name).lower()
        return "".join(
            char for char in normalized if unicodedata.category(char)[0] in "LN"
        )

    groups = defaultdict(list)
    for (city, district, name), listing_ids in listing_ids_by_community.items():
        groups[
            city, district, normalize_name(name), "" if normalize_name(name) else name
        ].append((-len(listing_ids), name))
    columns = [
        "city",
        "district",
        "community",
        "name_key",
        "canonical",
        "listing_count",
        "spelling_count",
    ]
    return [
        dict(
            zip(
                columns,
                (
                    city,
                    district,
                    name,
                    name_key,
                    min(spellings)[1],
                    -negated_count,
                    len(spellings),
                ),
            )
        )
        for (city, district, name_key, _), spellings in groups.items()
        for negated_count, name in spellings
    ]
