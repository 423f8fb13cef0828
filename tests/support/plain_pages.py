"""Pure-Python reference page queries that favour clarity over speed and share no code with the Spark versions."""

import json
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from functools import cached_property
from itertools import product

from tests.support.tables import read_table, run_duckdb_query
from tests.support.tree import Element, parse_html

ONE_DAY = timedelta(days=1)
URL_PATTERNS = {
    "detail": r"/ershoufang/(?P<listing_id>[0-9]+)\.html",
    "result_page": r"/ershoufang/(?P<slug>[^/]+)/pg(?P<page_no>[0-9]+)p(?P<band>[0-9]+)",
    "city_index": r"/ershoufang",
    "district_index": r"/ershoufang/(?P<slug>[^/]+)",
    "band_index": r"/ershoufang/(?P<slug>[^/]+)/p(?P<band>[0-9]+)",
    "city_market": r"/fangjia",
    "district_market": r"/fangjia/(?P<slug>[^/]+)",
    "other": r".*",
}

KNOWN_LABELS = """所在楼层 建筑面积 套内面积 户型结构 建筑类型 房屋朝向 建筑结构 装修情况 梯户比例 供暖方式
    配备电梯 产权年限 挂牌时间 交易权属 房屋用途 房屋年限 产权所属 抵押信息""".split()
TYPED_ATTRIBUTES = {"total_floors", "gross_area", "inner_area", "listed_date"}


def parse_integer(text: str | None, bits: int = 63) -> int | None:
    if (
        text is not None
        and re.fullmatch(r"[+-]?[0-9]+", text.strip())
        and abs(int(text)) < 2**bits
    ):
        return int(text)
    return None


def safe_divide(numerator, denominator) -> Decimal | None:
    return (
        Decimal(round(Fraction(numerator) * 100 / Fraction(denominator))) / 100
        if denominator
        else None
    )


def number(text: str | None, integer_digits: int) -> Decimal | None:
    if text is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text.strip()):
        return None
    value = safe_divide(text.strip(), 1)
    return value if abs(value) < 10**integer_digits else None


def parse_date(text: str | None) -> date | None:
    try:
        return date.fromisoformat(re.fullmatch(r"\s*(\d{4}-\d\d-\d\d)\s*", text)[1])
    except (TypeError, ValueError):
        return None


def make_day_row(key: tuple, **fields) -> dict:
    return {"city": key[0], "snapshot_date": key[1]} | fields


@dataclass
class Capture:
    city: str
    snapshot_date: date
    url: str
    attempt: int
    fetched_at: datetime
    html: str | None

    def __post_init__(self):
        self.day = (self.city, self.snapshot_date)
        self.key = make_day_row(self.day, url=self.url, attempt=self.attempt)
        self.path = "/" + self.url.split("/", 3)[3]
        self.kind = next(
            kind
            for kind, pattern in URL_PATTERNS.items()
            if re.fullmatch(pattern, self.path)
        )
        groups = re.fullmatch(URL_PATTERNS[self.kind], self.path).groupdict()
        self.slug, self.listing_id = groups.get("slug"), parse_integer(
            groups.get("listing_id")
        )
        self.band, self.page_no = parse_integer(groups.get("band"), 31), parse_integer(
            groups.get("page_no"), 31
        )
        self.page = parse_html(self.html)
        self.info = self.page.first("div", "newwrap baseinform")

    @cached_property
    def headline(self) -> dict:
        area_links = self.page.first("div", "areaName").every("a") + [
            Element(),
            Element(),
        ]
        unit_price = self.page.first("div", "unitPrice").text
        return {
            "total_price": number(self.page.first("span", "total").text, 10),
            "unit_price": number(unit_price and unit_price.replace("元/平米", ""), 10),
            "layout": self.page.first("div", "room").first("div", "mainInfo").text,
            "community": self.page.first("div", "communityName").first("a").text,
            "district": area_links[0].text,
            "subarea": area_links[1].text,
        }

    def value(self, block: str, label: str, delimiter: str = "\n") -> str | None:
        label = re.escape(label)
        match = re.search(
            f"{label}(.*?)(?:{label}|\\Z)",
            self.info.first("div", block).text or "",
            re.DOTALL,
        )
        return (
            match
            and (match[1].strip() if block == "transaction" else match[1]).partition(
                delimiter
            )[0]
        )

    @cached_property
    def base(self) -> dict:
        floor = self.value("base", "所在楼层", "(")
        total_floors = (
            (self.info.first("div", "base").text or "")
            .partition("(共")[2]
            .partition("层")[0]
        )
        return {
            "floor_band": floor,
            "total_floors": None if floor is None else parse_integer(total_floors, 31),
            "gross_area": number(self.value("base", "建筑面积", "㎡"), 8),
            "inner_area": number(self.value("base", "套内面积", "㎡"), 8),
            "layout_structure": self.value("base", "户型结构"),
            "building_type": self.value("base", "建筑类型"),
            "orientation": self.value("base", "房屋朝向"),
            "building_structure": self.value("base", "建筑结构"),
            "decoration": self.value("base", "装修情况"),
            "elevator_ratio": self.value("base", "梯户比例"),
            "heating": self.value("base", "供暖方式"),
            "elevator": self.value("base", "配备电梯"),
            "tenure": self.value("base", "产权年限"),
        }

    @cached_property
    def transaction(self) -> dict:
        return {
            "listed_date": parse_date(self.value("transaction", "挂牌时间")),
            "title_type": self.value("transaction", "交易权属"),
            "property_use": self.value("transaction", "房屋用途"),
            "holding_period": self.value("transaction", "房屋年限"),
            "ownership": self.value("transaction", "产权所属"),
            "mortgage": self.value("transaction", "抵押信息"),
        }

    @cached_property
    def utilities(self) -> dict:
        return {
            name: ("商" if "商" + utility in self.info.text_nodes else "民") + utility
            for name, utility in (("water_tariff", "水"), ("power_tariff", "电"))
        }

    @cached_property
    def reason(self) -> str | None:
        base = self.info.first("div", "base").text
        required = [self.headline[name] for name in ("layout", "community", "subarea")]
        required += [
            self.page.first("div", "unitPrice").text,
            base,
            self.info.first("div", "transaction").text,
        ]
        reject_conditions = {
            "no_page": self.html is None,
            "not_found": self.page.first("div", "icon-404 icon fl"),
            "bad_price": self.headline["total_price"] is None,
            "missing_block": None in required,
            "bad_floor": base and "所在楼层" in base and "(共" not in base,
            "bad_area": self.base["gross_area"] is None,
        }
        return next(
            (reason for reason, applies in reject_conditions.items() if applies), None
        )

    @property
    def row(self) -> dict:
        key = make_day_row(self.day, listing_id=self.listing_id, url=self.url)
        return key | self.headline | self.base | self.utilities | self.transaction

    @cached_property
    def items(self) -> list[tuple[int | None, str | None]]:
        items = []
        for item in self.page.every("li", "clear"):
            href = item.first("div", "title").first("a").attributes.get("href")
            digits = re.sub("[^0-9]", "", href or "")
            problem = (
                "no_link" if href is None else "overflow" if digits else "no_digits"
            )
            items.append(
                (None, problem)
                if parse_integer(digits) is None
                else (int(digits), None)
            )
        return items

    @property
    def ids(self) -> list[int]:
        return [listing_id for listing_id, problem in self.items if problem is None]

    @property
    def links(self) -> list[Element]:
        menus = [
            div
            for div in self.page.every("div")
            if div.attributes.get("data-role") == "ershoufang"
        ]
        links = menus[0].every("a") if menus else []
        return [
            link
            for link in links
            if link.attributes.get("href", "").startswith("/ershoufang")
        ]

    @property
    def count(self) -> int | None:
        return parse_integer(self.page.first("h2", "total fl").first("span").text)

    @property
    def total_pages(self) -> int | None:
        pagination = self.page.first(
            "div", "page-box house-lst-page-box"
        ).attributes.get("page-data", "")
        try:
            return (
                parse_integer(str(json.loads(pagination).get("totalPage")), 31)
                if self.kind == "band_index"
                else None
            )
        except ValueError:
            return None

    @property
    def counters(self) -> list[Element]:
        return self.page.first("div", "box-l-b").every("div", "num")

    @cached_property
    def is_usable(self) -> bool:
        if self.kind == "detail":
            return self.reason is None
        if self.kind == "result_page":
            return bool(self.ids)
        return {
            "city_index": bool(self.links),
            "city_market": len(self.counters) >= 3,
            "district_market": bool(self.page.first("div", "item item-1-2")),
        }.get(self.kind, self.count is not None)


class ReferencePageQueries:
    """Reference implementation in which each public method returns the expected rows for the query of the same name."""

    def __init__(self, data_dir: str, row_filter=lambda row: True):
        self._folder = data_dir
        self._tables = {
            name: [
                Capture(*row)
                for row in {
                    tuple(r.values())
                    for r in read_table(data_dir, name)
                    if row_filter(r)
                }
            ]
            for name in ("overview_pages", "listing_pages")
        }
        self._tries = defaultdict(list)
        for capture in sorted(
            sum(self._tables.values(), []), key=lambda capture: capture.attempt
        ):
            self._tries[capture.day, capture.path].append(capture)
        self._tries = dict(self._tries)
        self._details, self._results = (
            [
                capture
                for capture in self._tables["listing_pages"]
                if capture.kind == kind
            ]
            for kind in ("detail", "result_page")
        )
        self._replies = run_duckdb_query(data_dir, "geocode_responses")
        self._located = {
            response["address"]: response
            for response in self._replies
            if response["chosen"]
        }
        self._names = {
            row["city"]: row["city_name"] for row in read_table(data_dir, "cities")
        }

    def _pages(self, *kinds: str) -> list[list[Capture]]:
        return [
            attempts for attempts in self._tries.values() if attempts[0].kind in kinds
        ]

    def _best(self, day: tuple, path: str) -> Capture | None:
        return next(
            (
                capture
                for capture in self._tries.get((day, path), [])
                if capture.is_usable
            ),
            None,
        )

    def _address(self, row: dict) -> str | None:
        city_name = self._names.get(row["city"])
        return city_name and f"{city_name}市{row['district']}区{row['community']}"

    @cached_property
    def _search(self) -> dict[tuple, list[dict]]:
        """Map each (city, date) to its districts, with listing IDs nested by band and result page."""
        districts_by_day = {}
        for attempts in self._pages("city_index"):
            day, city_index = attempts[0].day, self._best(
                attempts[0].day, "/ershoufang"
            )
            for position, link in enumerate(city_index.links if city_index else [], 1):
                slug = re.sub(
                    r"(?s).\Z",
                    "",
                    "".join(link.attributes["href"].split("/ershoufang/")),
                )
                index_page = self._best(day, f"/ershoufang/{slug}")
                district = {
                    "position": position,
                    "slug": slug,
                    "name": link.text,
                    "bands": {},
                }
                district["count"] = index_page and index_page.count
                for band in range(1, 9) if district["count"] else []:
                    index_page = self._best(day, f"/ershoufang/{slug}/p{band}")
                    page_numbers = range(
                        1,
                        1
                        + (
                            index_page
                            and index_page.count
                            and index_page.total_pages
                            or 0
                        ),
                    )
                    pages = {
                        n: self._best(day, f"/ershoufang/{slug}/pg{n}p{band}")
                        for n in page_numbers
                    }
                    pages = {n: page.ids if page else [] for n, page in pages.items()}
                    district["bands"][band] = {
                        "count": index_page and index_page.count,
                        "pages": pages,
                    }
                districts_by_day.setdefault(day, []).append(district)
        return districts_by_day

    @property
    def _entries(self) -> list[tuple[dict, dict]]:
        return [
            (
                make_day_row(day, position=district["position"], slug=district["slug"]),
                district,
            )
            for day, districts in self._search.items()
            for district in districts
        ]

    @cached_property
    def _expected(self) -> list[tuple[dict, list[int]]]:
        url_template = "http://{city}.homes.example/ershoufang/{slug}/pg{0}p{1}"
        return [
            (
                key
                | {
                    "band": band,
                    "page_no": page_no,
                    "url": url_template.format(page_no, band, **key),
                },
                ids,
            )
            for key, district in self._entries
            for band, band_results in district["bands"].items()
            for page_no, ids in band_results["pages"].items()
        ]

    @cached_property
    def _found(self) -> dict[tuple, dict[int, list[Capture]]]:
        """Map each (city, date) to its discovered listing IDs and their detail page captures."""
        discovered = {day: {} for day in self._search}
        for row in self.city_listing_ids():
            day, listing_id = (row["city"], row["snapshot_date"]), row["listing_id"]
            discovered[day][listing_id] = self._tries.get(
                (day, f"/ershoufang/{listing_id}.html"), []
            )
        return discovered

    def _today(self, day: tuple) -> dict[int, dict]:
        captures = {
            listing_id: self._best(day, f"/ershoufang/{listing_id}.html")
            for listing_id in self._found[day]
        }
        return {
            listing_id: capture.row
            for listing_id, capture in captures.items()
            if capture
        }

    @cached_property
    def _stored(self) -> dict[tuple, dict[int, dict]]:
        snapshots = {
            (run["city"], run["snapshot_date"]): {}
            for run in read_table(self._folder, "runs")
        }
        for row in read_table(self._folder, "listings"):
            snapshots.get((row["city"], row["snapshot_date"]), {})[
                row["listing_id"]
            ] = row
        return snapshots

    def _yesterday(self, day: tuple) -> dict[int, dict] | None:
        previous_day = (day[0], day[1] - ONE_DAY)
        return (
            self._today(previous_day)
            if previous_day in self._search
            else self._stored.get(previous_day)
        )

    def _changes(self, day: tuple) -> dict[str, dict[int, tuple]] | None:
        """Return {listing_id: (price, old_price)} for each change table, or None without a previous-day snapshot."""
        previous_snapshot = self._yesterday(day)
        if previous_snapshot is None:
            return None
        new, old = (
            {n: row["total_price"] for n, row in rows.items()}
            for rows in (self._today(day), previous_snapshot)
        )
        return {
            "added": {n: (new[n], None) for n in new.keys() - old.keys()},
            "removed": {n: (old[n], None) for n in old.keys() - new.keys()},
            "drops": {
                n: (new[n], old[n]) for n in new.keys() & old.keys() if new[n] < old[n]
            },
            "rises": {
                n: (new[n], old[n]) for n in new.keys() & old.keys() if new[n] > old[n]
            },
        }

    def page_scan(self):
        for source, captures in self._tables.items():
            for capture in captures:
                url_parts = {
                    name: getattr(capture, name)
                    for name in ("kind", "slug", "band", "page_no", "listing_id")
                }
                body_chars = None if capture.html is None else len(capture.html)
                yield capture.key | url_parts | {
                    "source": source,
                    "body_chars": body_chars,
                }

    def district_catalog(self):
        return [key | {"district": district["name"]} for key, district in self._entries]

    def advertised_counts(self):
        for page, *_ in self._pages("district_index", "band_index"):
            chosen = self._best(page.day, page.path)
            counts = {
                "advertised_count": chosen and chosen.count,
                "total_pages": chosen and chosen.total_pages,
            }
            yield make_day_row(
                page.day, url=page.url, slug=page.slug, band=page.band, **counts
            )

    def expected_bands(self):
        for key, district in self._entries:
            for band in district["bands"]:
                url = f"http://{key['city']}.homes.example/ershoufang/{key['slug']}/p{band}"
                yield key | {
                    "band": band,
                    "district_count": district["count"],
                    "url": url,
                }

    def expected_pages(self):
        return [page for page, _ in self._expected]

    def result_page_ids(self):
        for capture in self._results:
            for position, (listing_id, problem) in enumerate(capture.items, 1):
                yield capture.key | {
                    "item_pos": position,
                    "listing_id": listing_id,
                    "problem": problem,
                }

    def city_listing_ids(self):
        for page, ids in self._expected:
            page_key = {name: value for name, value in page.items() if name != "url"}
            yield from (
                page_key | {"item_no": n, "listing_id": listing_id}
                for n, listing_id in enumerate(ids, 1)
            )

    def discover_listing_ids(self):
        seen_by_day = defaultdict(dict)
        for row in self.city_listing_ids():
            seen = seen_by_day[row["city"], row["snapshot_date"]]
            del row["position"], row["item_no"]
            first_row = seen.setdefault(
                row["listing_id"],
                row | {"first_seen_rank": len(seen) + 1, "times_seen": 0},
            )
            first_row["times_seen"] += 1
        return [row for seen in seen_by_day.values() for row in seen.values()]

    def id_manifest(self):
        for day, discovered in self._found.items():
            for n in discovered:
                yield make_day_row(
                    day,
                    listing_id=n,
                    url=f"https://{day[0]}.homes.example/ershoufang/{n}.html",
                )

    def listing_headline(self):
        return [
            page.key | page.headline for page in self._details if page.html is not None
        ]

    def listing_base_attrs(self):
        return [
            page.key | page.base
            for page in self._details
            if page.info.first("div", "base")
        ]

    def listing_utilities(self):
        return [page.key | page.utilities for page in self._details if page.info]

    def listing_transaction_attrs(self):
        return [
            page.key | page.transaction
            for page in self._details
            if page.info.first("div", "transaction")
        ]

    def listing_validation(self):
        return [
            page.key | {"listing_id": page.listing_id, "reject_reason": page.reason}
            for page in self._details
        ]

    def listing_snapshot(self):
        return [row for day in self._search for row in self._today(day).values()]

    def resolve_attempts(self):
        for attempts in self._pages("detail", "result_page"):
            page = attempts[0]
            chosen = self._best(attempts[0].day, attempts[0].path)
            outcome = (
                "failed"
                if chosen is None
                else "first_try" if chosen is page else "recovered"
            )
            resolution = {
                "attempts": len(attempts),
                "chosen_attempt": chosen and chosen.attempt,
                "outcome": outcome,
            }
            yield make_day_row(page.day, url=page.url, kind=page.kind, **resolution)

    def extract_district_deals(self):
        for day, districts in self._search.items():
            pages = [
                self._best(day, f"/fangjia/{district['slug']}")
                for district in districts
            ]
            blocks = [
                page.page.first("div", "item item-1-2") if page else Element()
                for page in pages
            ]
            deals = [
                parse_integer(block.first("div", "num").first("span").text) or 0
                for block in blocks
            ]
            for district, count in zip(districts, deals):
                yield make_day_row(
                    day,
                    position=district["position"],
                    slug=district["slug"],
                    deals=count,
                    city_deals=sum(deals),
                )

    def _counters(self, day: tuple) -> dict:
        chosen = self._best(day, "/fangjia")
        names = ("site_new_listings", "site_new_customers", "site_viewings")
        return {
            name: chosen and parse_integer(chosen.counters[index].text)
            for index, name in enumerate(names)
        }

    def extract_market_counters(self):
        return [
            make_day_row(page.day, **self._counters(page.day))
            for page, *_ in self._pages("city_market")
        ]

    def daily_run(self):
        deals = {
            (row["city"], row["snapshot_date"]): row["city_deals"]
            for row in self.extract_district_deals()
        }
        for day in self._search:
            rows, changes = self._today(day).values(), self._changes(day)
            price_sum, area_sum = (
                sum(row[name] for row in rows) for name in ("total_price", "gross_area")
            )
            metrics = {
                "total_count": len(rows),
                "avg_unit_price": safe_divide(price_sum * 10000, area_sum),
            }
            for table in ("added", "removed", "drops", "rises"):
                metrics[f"{table.rstrip('s')}_count"] = changes and len(changes[table])
            for direction in ("drop", "rise"):
                price_pairs = changes[f"{direction}s"].values() if changes else []
                change_pcts = [
                    safe_divide(abs(new - old) * 100, old)
                    for new, old in price_pairs
                    if old
                ]
                metrics[f"mean_{direction}_pct"] = changes and (
                    safe_divide(sum(change_pcts), len(change_pcts)) or 0
                )
            yield make_day_row(
                day, deal_count=deals[day], **metrics, **self._counters(day)
            )

    def _district_prices(self) -> dict[tuple, list[tuple]]:
        """Return (district, average unit price) pairs for each (city, date), in catalog order."""
        prices = {}
        for sheet in read_table(self._folder, "stats_sheets"):
            sheet_prices = [
                (entry["district"], number(entry["avg_unit_price"], 16))
                for entry in sheet["district_prices"] or []
            ]
            prices[sheet["city"], sheet["snapshot_date"]] = sheet_prices
        prices |= {day: [] for day in self._stored}
        for row in sorted(
            run_duckdb_query(self._folder, "district_avg_price"),
            key=lambda row: row["position"],
        ):
            prices[row["city"], row["snapshot_date"]].append(
                (row["district"], row["avg_unit_price"])
            )
        for day, districts in self._search.items():
            prices[day], listings = [], self._today(day).values()
            for district in districts:
                rows = [row for row in listings if row["district"] == district["name"]]
                price_sum, area_sum = (
                    sum(row[name] for row in rows)
                    for name in ("total_price", "gross_area")
                )
                prices[day].append(
                    (
                        district["name"],
                        safe_divide(price_sum * 10000, area_sum) if rows else 0,
                    )
                )
        return prices

    def daily_delivery(self):
        metric_columns = ["total_count", "avg_unit_price", "deal_count"]
        null_defaults = dict.fromkeys(
            [
                "total_price",
                "change_pct",
                "lng",
                "lat",
                "row_no",
                "district_names",
                "district_prices",
            ]
        )
        metrics = [*run_duckdb_query(self._folder, "stats_history"), *self.daily_run()]
        metrics, prices = {
            (row["city"], row["snapshot_date"]): row for row in metrics
        }, self._district_prices()
        for day in self._search:
            sheet_rows = []
            for n, row in self._today(day).items():
                geocode = self._located.get(self._address(row), {})
                sheet_rows.append(
                    (
                        "total",
                        n,
                        {
                            "total_price": row["total_price"],
                            "lng": geocode.get("lng"),
                            "lat": geocode.get("lat"),
                        },
                    )
                )
            for sheet, rows in (self._changes(day) or {}).items():
                for n, (new, old) in rows.items():
                    change_pct = safe_divide(abs(new - old) * 100, old) if old else None
                    sheet_rows.append(
                        (sheet, n, {"total_price": new, "change_pct": change_pct})
                    )
            history_days = sorted(
                (
                    stats_day
                    for stats_day in metrics
                    if stats_day[0] == day[0] and stats_day <= day
                ),
                reverse=True,
            )
            for row_no, stats_day in enumerate(history_days, 1):
                price_pairs = sorted(
                    pair
                    for pair in dict(reversed(prices[stats_day])).items()
                    if pair[1] is not None
                )
                districts = {
                    "district_names": [pair[0] for pair in price_pairs],
                    "district_prices": [pair[1] for pair in price_pairs],
                }
                sheet_rows.append(
                    (
                        "stats",
                        stats_day[1],
                        {name: metrics[stats_day][name] for name in metric_columns}
                        | districts
                        | {"row_no": row_no},
                    )
                )
            for sheet, key, cells in sheet_rows:
                yield make_day_row(
                    day, sheet=sheet, row_key=str(key)
                ) | null_defaults | dict.fromkeys(metric_columns) | cells

    def renamed_label_backfill(self):
        candidates = defaultdict(list)
        compared = Counter()
        agreed = Counter()
        for day in self._search:
            previous_snapshot = self._yesterday(day) or {}
            for n, block in product(self._today(day), ("base", "transaction")):
                page = self._best(day, f"/ershoufang/{n}.html")
                labels = {
                    span.text.strip()
                    for span in page.info.first("div", block).every("span", "label")
                }
                null_fields = {
                    name
                    for name, value in getattr(page, block).items()
                    if value is None
                } - TYPED_ATTRIBUTES
                for label, field in product(labels - {"", *KNOWN_LABELS}, null_fields):
                    value = page.value(
                        block, label, "(" if field == "floor_band" else "\n"
                    )
                    candidates[day, n, field].append((label, value))
                    compared[label, field] += (
                        previous_snapshot.get(n, {}).get(field) is not None
                    )
                    agreed[label, field] += (
                        previous_snapshot.get(n, {}).get(field) == value
                    )
        for (day, n, field), pairs in candidates.items():
            ranked = sorted(
                (-agreed[label, field], label, value) for label, value in pairs
            )
            for _, label, value in [
                candidate
                for candidate in ranked
                if -2 * candidate[0] > compared[candidate[1], field]
            ][:1]:
                counts = {
                    "compared": compared[label, field],
                    "agreed": agreed[label, field],
                }
                yield make_day_row(
                    day, listing_id=n, field=field, label=label, value=value, **counts
                )

    def daily_run_resume(self):
        for day in self._search:
            tables = dict.fromkeys(["added", "removed", "drops", "rises"], {}) | (
                self._changes(day) or {}
            )
            tables["snapshot"] = {
                n: (row["total_price"], None) for n, row in self._today(day).items()
            }
            for name, rows in tables.items():
                price_sum = sum(price for price, _ in rows.values())
                yield make_day_row(
                    day,
                    table_name=name,
                    row_count=len(rows),
                    price_sum=price_sum,
                    finished_marks=1,
                )

    @property
    def _captured_dates(self) -> list[date]:
        return sorted(
            {capture.snapshot_date for capture in self._tables["overview_pages"]}
        )

    def run_for_date(self):
        run_rows = [
            row | {"source": "pages"}
            for row in self.daily_run()
            if row["snapshot_date"] < self._captured_dates[-1]
        ]
        rows = run_duckdb_query(self._folder, "stats_history") + run_rows
        return {(row["city"], row["snapshot_date"]): row for row in rows}.values()

    def _statuses(self) -> dict[tuple, str]:
        statuses = {
            (day, n): "listed" for day in self._search for n in self._today(day)
        }
        for day in self._search:
            for table, rows in (self._changes(day) or {}).items():
                statuses |= {(day, n): table.rstrip("s") for n in rows}
        return statuses

    def late_page_catchup(self):
        late_date = self._captured_dates[-1] - ONE_DAY
        first_statuses = ReferencePageQueries(
            self._folder,
            lambda row: row["attempt"] == 1 or row["snapshot_date"] != late_date,
        )._statuses()
        final_statuses = self._statuses()
        prices = {
            (day, n): row["total_price"]
            for day in self._search
            for n, row in self._today(day).items()
        }
        for key in first_statuses | final_statuses:
            statuses = {
                "first_status": first_statuses.get(key),
                "final_status": final_statuses.get(key),
            }
            yield make_day_row(
                key[0], listing_id=key[1], total_price=prices.get(key), **statuses
            )

    def detail_fetch_plan(self):
        snapshots = {
            day: (self._today(day), self._yesterday(day) or {}) for day in self._search
        }
        for row in self.discover_listing_ids():
            day, listing_id = (row["city"], row["snapshot_date"]), row["listing_id"]
            page = self._best(
                day, "/ershoufang/{slug}/pg{page_no}p{band}".format(**row)
            )
            price_text = (
                page.page.every("li", "clear")[page.items.index((listing_id, None))]
                .first("div", "totalPrice")
                .text
            )
            shown_price = number(price_text and price_text.replace("万", ""), 10)
            new, old = (rows.get(listing_id) for rows in snapshots[day])
            reasons = {
                "new": not old,
                "unpriced": shown_price is None,
                "repriced": old and shown_price != old["total_price"],
            }
            action = next(
                (f"fetch_{reason}" for reason, applies in reasons.items() if applies),
                "reuse",
            )
            fields = set(new or ()) - {"snapshot_date", "url"}
            stale_count = (
                sum(new[name] != old[name] for name in fields)
                if new and action == "reuse"
                else None
            )
            prices = {
                "shown_price": shown_price,
                "old_total_price": old and old["total_price"],
            }
            yield make_day_row(
                day,
                listing_id=listing_id,
                action=action,
                stale_fields=stale_count,
                **prices,
            )

    def removal_causes(self):
        for day in self._search:
            for listing_id, (price, _) in (
                (self._changes(day) or {}).get("removed", {}).items()
            ):
                attempts = self._found[day].get(listing_id)
                if attempts is None:
                    cause = (
                        "search_missed"
                        if self._best(day, f"/ershoufang/{listing_id}.html")
                        else "delisted"
                    )
                else:
                    cause = "page_rejected" if attempts else "page_missing"
                reason = attempts[-1].reason if attempts else None
                yield make_day_row(
                    day,
                    listing_id=listing_id,
                    total_price=price,
                    cause=cause,
                    reject_reason=reason,
                )

    def retry_worklist(self):
        retry_targets = {}
        geocode_attempts = Counter(response["address"] for response in self._replies)
        for page, ids in self._expected:
            day, path = (page["city"], page["snapshot_date"]), "/" + page["url"].split(
                "/", 3
            )[3]
            if not ids:
                retry_targets[day, "result_page", page["url"]] = len(
                    self._tries.get((day, path), [])
                )
        for day, discovered in self._found.items():
            rows = self._today(day)
            for n in discovered.keys() - rows.keys():
                retry_targets[
                    day, "detail", f"https://{day[0]}.homes.example/ershoufang/{n}.html"
                ] = len(discovered[n])
            for address in (
                set(map(self._address, rows.values())) - self._located.keys() - {None}
            ):
                retry_targets[day, "geocode", address] = geocode_attempts[address]
        return [
            make_day_row(day, kind=kind, target=target, attempts=n)
            for (day, kind, target), n in retry_targets.items()
        ]

    def capture_coverage(self):
        for key, district in self._entries:
            searches = {
                band: (results["count"], [*results["pages"].values()])
                for band, results in district["bands"].items()
            }
            searches[0] = (
                district["count"],
                [page for _, pages in searches.values() for page in pages],
            )
            for band, (count, pages) in searches.items():
                ids = sum(pages, [])
                yield key | {
                    "band": band,
                    "advertised_count": count,
                    "pages_expected": len(pages),
                    "pages_read": sum(map(bool, pages)),
                    "found_count": len(ids),
                    "distinct_count": len(set(ids)),
                    "shortfall": None if count is None else count - len(ids),
                }

    def run_funnel(self):
        found_counts = Counter(
            (row["city"], row["snapshot_date"]) for row in self.city_listing_ids()
        )
        for day, discovered in self._found.items():
            rows = self._today(day).values()
            yield make_day_row(
                day,
                found_count=found_counts[day],
                id_count=len(discovered),
                fetched_count=sum(
                    any(page.html is not None for page in attempts)
                    for attempts in discovered.values()
                ),
                parsed_count=len(rows),
                located_count=sum(self._address(row) in self._located for row in rows),
                parsed_pct=safe_divide(len(rows) * 100, len(discovered)),
            )

    def page_label_drift(self):
        page_labels = defaultdict(list)
        city_labels = defaultdict(set)
        for page in self._details:
            for block in ("base", "transaction"):
                if element := page.info.first("div", block):
                    labels = {
                        span.text.strip() for span in element.every("span", "label")
                    } - {""}
                    page_labels[page.day, block].append(labels)
                    city_labels[page.city, block] |= labels

        def compute_share_pct(label_sets: list[set], label: str) -> Decimal | None:
            return safe_divide(
                100 * sum(label in labels for labels in label_sets), len(label_sets)
            )

        for (day, block), label_sets in page_labels.items():
            for label in city_labels[day[0], block]:
                previous_pct = compute_share_pct(
                    page_labels.get(((day[0], day[1] - ONE_DAY), block), []), label
                )
                yield make_day_row(
                    day,
                    block=block,
                    label=label,
                    captures=len(label_sets),
                    with_label=sum(label in labels for labels in label_sets),
                    share_pct=compute_share_pct(label_sets, label),
                    share_change=(
                        None
                        if previous_pct is None
                        else compute_share_pct(label_sets, label) - previous_pct
                    ),
                )

    def stream_detail_ingest(self):
        chosen_pages = [
            self._best(page.day, page.path) for page, *_ in self._pages("detail")
        ]
        return [
            page.row | {"attempt": page.attempt}
            for page in chosen_pages
            if page and page.listing_id is not None
        ]

    def stream_capture_health(self):
        windows = defaultdict(list)
        for page in self._details:
            window_start = page.fetched_at.replace(
                minute=page.fetched_at.minute // 15 * 15, second=0, microsecond=0
            )
            windows[page.city, window_start].append(page)
        for (city, window_start), pages in windows.items():
            rejected_count = sum(page.reason is not None for page in pages)
            yield {
                "city": city,
                "window_start": window_start,
                "captures": len(pages),
                "retries": sum(page.attempt > 1 for page in pages),
                "no_body": sum(page.html is None for page in pages),
                "rejected": rejected_count,
                "is_alert": len(pages) >= 10 and rejected_count * 5 > len(pages),
            }

    def stream_fetch_lag(self):
        listed_times = defaultdict(list)
        for page in self._results:
            for listing_id in page.ids:
                listed_times[page.day, listing_id].append(page.fetched_at)
        for (day, listing_id), timestamps in listed_times.items():
            attempts = self._tries.get((day, f"/ershoufang/{listing_id}.html"), [])
            detail_at = min(
                (page.fetched_at for page in attempts if page.html is not None),
                default=None,
            )
            is_slow = detail_at and detail_at - min(timestamps) > timedelta(hours=4)
            status = (
                "missing" if detail_at is None else "slow" if is_slow else "in_time"
            )
            yield make_day_row(
                day,
                listing_id=listing_id,
                listed_at=min(timestamps),
                detail_at=detail_at,
                status=status,
            )
