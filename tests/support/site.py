"""Builders for test pages that match the listing site's HTML markup. All content is synthetic."""

from collections.abc import Iterable, Mapping

from tests.support.tables import day, make_timestamp

BASE_ATTRIBUTES = {
    "所在楼层": "中楼层 (共18层)",
    "建筑面积": "80㎡",
    "户型结构": "平层",
    "套内面积": "暂无数据",
    "建筑类型": "板楼",
    "房屋朝向": "南 北",
    "建筑结构": "钢混结构",
    "装修情况": "精装",
    "梯户比例": "一梯两户",
    "配备电梯": "暂无数据",
    "产权年限": "70年",
    "用水类型": "商水",
}
TRANSACTION_ATTRIBUTES = {
    "挂牌时间": "2024-01-15",
    "交易权属": "商品房",
    "房屋用途": "普通住宅",
    "房屋年限": "满五年",
    "产权所属": "非共有",
    "抵押信息": "无抵押",
}


def make_capture(
    day_number: int, path: str, html: str | None, attempt=1, city="aa", minute=0.0
) -> dict:
    scheme = (
        "https" if path.endswith(".html") or path.startswith("/fangjia") else "http"
    )
    return {
        "city": city,
        "snapshot_date": day(day_number),
        "url": f"{scheme}://{city}.homes.example{path}",
        "attempt": attempt,
        "fetched_at": make_timestamp(day_number, minute),
        "html": html,
    }


def detail_html(
    price="500",
    district="north",
    community="elms",
    base=BASE_ATTRIBUTES,
    transaction=TRANSACTION_ATTRIBUTES,
) -> str:
    base_items = "".join(
        f'<li><span class="label">{key}</span>{value}</li>\n'
        for key, value in base.items()
    )
    transaction_items = "".join(
        f'<li><span class="label">{key}</span>\n  <span>{value}</span></li>\n'
        for key, value in transaction.items()
    )
    return f"""<html><body><div class="price"><span class="total">{price}</span>
<div class="unitPrice"><span>62500<i>元/平米</i></span></div></div>
<div class="room"><div class="mainInfo">2室1厅</div></div>
<div class="communityName"><a>{community}</a><a>地图</a></div>
<div class="areaName"><a>{district}</a><a>quay</a></div>
<div class="newwrap baseinform">
<div class="base"><div class="name">基本属性</div><ul>
{base_items}</ul></div>
<div class="transaction"><ul>
{transaction_items}</ul></div>
</div></body></html>"""


def index_html(districts: Iterable[tuple[str, str]]) -> str:
    links = "".join(
        f'<a href="/ershoufang/{slug}/">{name}</a>' for slug, name in districts
    )
    return f'<div data-role="ershoufang"><a href="https://far.example/ershoufang/x/">far</a>{links}</div>'


def count_html(count, pages=None) -> str:
    pagination = f"""<div class="page-box house-lst-page-box" page-data='{{"totalPage":{pages}}}'></div>"""
    return f'<h2 class="total fl">共<span> {count} </span>套</h2>' + (
        "" if pages is None else pagination
    )


def results_html(ids: Iterable, prices: Mapping | None = None) -> str:
    item_template = '<li class="clear item"><div class="title"><a href="/ershoufang/{}.html">home</a></div>{}</li>'
    price_divs = {
        key: f'<div class="totalPrice"><span>{price}</span>万</div>'
        for key, price in (prices or {}).items()
    }
    return (
        "<ul>"
        + "".join(item_template.format(key, price_divs.get(key, "")) for key in ids)
        + "</ul>"
    )


def deals_html(deals) -> str:
    return (
        f'<div class="item item-1-2"><div class="num"><span>{deals}</span></div></div>'
    )


def counters_html(counters: Iterable) -> str:
    return (
        '<div class="box-l-b">'
        + "".join(f'<div class="num">{n}</div>' for n in counters)
        + "</div>"
    )


def make_day_captures(day_number: int, prices: dict[int, str]) -> dict[str, list[dict]]:
    """Build a full day of captures for a single-district city from a mapping of listing ID to asking price."""
    overview_pages = {
        "/ershoufang": index_html([("n", "north")]),
        "/ershoufang/n": count_html(len(prices)),
        "/ershoufang/n/p1": count_html(len(prices), pages=1),
        "/fangjia/n": deals_html(12),
        "/fangjia": counters_html([310, 2200, 9100]),
    }
    listing_pages = {
        f"/ershoufang/{listing_id}.html": detail_html(price)
        for listing_id, price in prices.items()
    }
    listing_pages["/ershoufang/n/pg1p1"] = results_html(prices, prices)
    return {
        "overview_pages": [
            make_capture(day_number, path, html)
            for path, html in overview_pages.items()
        ],
        "listing_pages": [
            make_capture(day_number, path, html) for path, html in listing_pages.items()
        ],
    }
