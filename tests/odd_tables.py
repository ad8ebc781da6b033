"""Generate small, low-cardinality input tables with frequent ties, nulls and duplicates.

All names, phone numbers, addresses and malformed strings are synthetic test data.
"""

import datetime
import json
import math
import random
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from dealmill.schemas import INLINED_MERCHANT_FIELDS, NARROW_DEAL_SCHEMA, TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
_START = datetime.datetime(2024, 2, 25, tzinfo=datetime.UTC)
# The last two values sort in opposite orders by code point and by UTF-16 code unit.
_SLUGS = [
    "spa",
    "spa",
    "gym",
    "hats",
    "Spa",
    "product",
    "two words",
    "",
    None,
    "～",
    "\U0001f3a9",
]
_NAMES = [
    "Guest Shopper",
    "Guest Shopper",
    "Ada One",
    "ada one",
    "Bo",
    "Zoë Two ",
    "",
    None,
]
_HTML = [
    None,
    "",
    "<p>a</p><P>b</P>",
    "1 < 2 &amp; 3 > 2",
    '<a title="x>y">z</a> <b class=\'open>stays',
    "<!-- gone <b> -->kept<script>1<2</SCRIPT >\n<style>p{}</style>é",
    "<!-- never closed > tail <script> text",
    'say "hi"\\ \t \U0001f600',
]
_CATEGORIES = [
    ("product", None, "Goods"),
    ("dining-nightlife", None, None),
    ("lonely", None, "Lonely"),
    ("spa", "activities-events", "Well, being"),
    ("gym", "activities-events", "Well, being"),
    ("hats", "product", None),
    ("two words", "hats", ""),
    ("～", "product", "～"),
    ("\U0001f3a9", "dining-nightlife", "\U0001f3a9"),
]


def serialize_record(record: dict, encoding: str) -> str:
    """Serialize a record to a single archive line in one of the four supported encodings."""

    def format_literal(value) -> str:
        return "u" + ascii(value) if isinstance(value, str) else repr(value)

    if encoding == "json":
        return json.dumps(record)
    if encoding == "dict":
        return (
            "{"
            + ", ".join(
                f"{format_literal(k)}: {format_literal(v)}" for k, v in record.items()
            )
            + "}"
        )
    ordered_dict_repr = (
        "OrderedDict(["
        + ", ".join(f"({k!r}, {format_literal(v)})" for k, v in record.items())
        + "])"
    )
    return json.dumps(ordered_dict_repr) if encoding == "quoted" else ordered_dict_repr


class _RandomDataGenerator(random.Random):
    def pick(self, *values):
        return self.choice(values)

    def moment(self) -> datetime.datetime:
        return _START + datetime.timedelta(hours=6 * self.randrange(16))

    def feed_time(self, invalid_rate: float = 0.15) -> str | None:
        if self.random() < invalid_rate:
            return self.pick(
                None,
                "",
                "2024-02-30T00:00:00Z",
                "2024-02-26 00:00:00",
                "2024-2-3T0:0:0Z",
            )
        return self.moment().strftime("%Y-%m-%dT%H:%M:%SZ")

    def deal_id(self) -> int | None:
        return self.pick(1, 1, 2, None, 2**62 + 1, *self.sample(range(3, 40), 5))

    def merchant(self) -> dict:
        contact_id = self.randrange(14)
        return {
            "id": self.pick(None, 0, 1, 1, *self.sample(range(2, 30), 6)),
            "name": self.pick("Shop", "SHOP ", "", None),
            "address": self.pick("1 Lane", "1 Lane", ""),
            "locality": "Town",
            "region": self.pick("North", "North", None),
            "postal_code": self.pick("00123", ""),
            "country": "Nowhere",
            "country_code": "NW",
            "latitude": self.pick(
                10.0, 10.0, 10.07, 10.11, 10.3, 89.99, 0.0, 95.0, None
            ),
            "longitude": self.pick(179.95, 179.95, -179.99, 179.83, 0.0, None),
            "phone_number": self.pick(
                f"555-01{contact_id:02d}", f"(555) 01{contact_id:02d}", *["n/a"] * 9
            ),
            "url": self.pick(
                f"s{contact_id}.example", f" S{contact_id}.EXAMPLE", *[""] * 8, None
            ),
        }

    def wide_deal(self, invalid_time_rate: float = 0.15) -> dict:
        slug = self.choice(_SLUGS)
        merchant = self.merchant()
        return {
            "id": self.deal_id(),
            "category": slug,
            "sub_category": self.pick(slug, slug, self.choice(_SLUGS)),
            "title": self.pick("Étape", " étape ", "it's None, {u'x': 1}", "", None),
            "description": self.choice(_HTML),
            "fine_print": self.choice(_HTML),
            "number_sold": self.pick(None, 0, 9, 9, 100),
            "url": self.pick("a", "b"),
            "price": self.pick(None, 0.0, 4.0, 10.0, 10.0, 55.5, 100.0, 1234.5, -1.0),
            "discount_percentage": self.pick(None, 0.0, 0.5, 0.69, 0.7, 0.7, 0.9, 1.0),
            "provider_name": self.pick("Acme", "Acme", "acme", "Zed", "", None),
            "online": self.pick(True, False, False, False, None),
            "expires_at": self.pick(
                self.feed_time(invalid_time_rate), "2030-01-01T00:00:00Z"
            ),
            "created_at": self.pick(
                self.feed_time(invalid_time_rate), *["2020-01-01T00:00:00Z"] * 3
            ),
            "updated_at": self.feed_time(invalid_time_rate),
            "merchant_id": merchant["id"],
        } | {f"merchant_{field}": merchant[field] for field in INLINED_MERCHANT_FIELDS}

    def message(self, message_id: int) -> dict:
        deal = self.wide_deal()
        for name in ("merchant_latitude", "merchant_longitude"):
            deal[name] = self.pick(
                *[f"{deal[name]}"] * 6, f" {deal[name]} ", "", "NaN", None
            )
        deal["price"] = self.pick(*[deal["price"]] * 20, math.nan, math.inf, -0.0)
        return {"message_id": message_id, "ingested_at": self.moment()} | deal

    def narrow_deals(self) -> list[dict]:
        deal = {
            name: value
            for name, value in self.wide_deal(0.03).items()
            if name in NARROW_DEAL_SCHEMA
        }
        deal |= {
            "category": self.pick("product", "dining-nightlife", "a/b=c", ""),
            "sub_category": self.pick("spa", "spa", "～", "\U0001f3a9"),
            "dataset": self.pick("products", "merchants", "odd name/1"),
        }
        return [
            deal,
            deal,
            deal | {"id": self.deal_id()},
            deal | {"title": "Z"},
            deal | {"price": math.nan},
        ]

    def raw_line(self) -> str:
        deal = self.wide_deal() | self.pick(
            {},
            {},
            {
                "price": "12.5",
                "number_sold": "7",
                "merchant_id": "",
                "merchant_latitude": "",
            },
            {
                "price": "free",
                "number_sold": 2.5,
                "online": "true",
                "title": 7,
                "extra": [1],
            },
            {
                "id": "8",
                "price": 3,
                "number_sold": 4.0,
                "discount_percentage": True,
                "extra": {},
            },
        )
        line = serialize_record(
            deal, self.pick("json", "json", "dict", "ordered", "quoted")
        )
        invalid_line = self.pick(
            "", "  ", "null", "[1]", "abs(-4)", "{u'id': 1 + 1}", '{"id": 1} x'
        )
        return self.pick(*[line] * 6, f" {line}\t", line[:-1], invalid_line)

    def page_body(self) -> str | None:
        def generate_entry():
            deal = self.wide_deal()
            feed_fields = {
                "category_slug": deal["category"],
                "short_title": deal["title"],
            }
            feed_fields |= {
                "untracked_url": "u",
                "merchant": self.pick(*[self.merchant()] * 3, None, []),
            }
            return self.pick(
                *[{"deal": deal | feed_fields}] * 8,
                None,
                {},
                {"deal": {}},
                {"deal": 5},
                7,
            )

        total = self.pick(0, 3, 100, 250, 250, None, "5", 5.5)
        deals = self.pick(*[[generate_entry() for _ in range(6)]] * 6, [], {}, None)
        body = json.dumps({"query": {"total": total}, "deals": deals})
        return self.pick(
            *[body] * 12, body[:-2], body + "}", f"[{body}]", "", "<html>", None
        )

    def crawl_url(self) -> str:
        slug = self.pick("spa", "hats", "product", "nope")
        return f"feed?x=1;category_slug={slug};v={self.pick(1, 2)}"

    def subscription(self, message_id: int) -> dict:
        sent_at = _START + datetime.timedelta(
            days=self.pick(1, 3, 3, 3), seconds=self.randrange(-9, 130, 3)
        )
        sent_at += datetime.timedelta(seconds=self.pick(0, 0, 2))
        compact_time = int(sent_at.strftime("%Y%m%d%H%M%S"))
        return {
            "message_id": message_id,
            "received_at": sent_at
            + datetime.timedelta(seconds=self.pick(0, 0, 1, 600, 100_000)),
            "full_name": self.choice(_NAMES),
            "subscribed_to": self.pick(
                *[self.choices(_SLUGS, k=self.randrange(7))] * 9, None
            ),
            "sent_time": self.pick(
                *[compact_time] * 20, None, 0, 20240230120000, 20240228235960
            ),
        }

    def topic_message(self, message_id: int) -> dict:
        event = self.subscription(message_id)
        fields = {
            "name": self.pick(*[event["full_name"]] * 9, 5),
            "timestamp": event["sent_time"],
        }
        fields |= self.pick(
            *[{"subscribed_to": event["subscribed_to"]}] * 6,
            {"subscribed_to": "spa"},
            {},
        )
        pages = self.pick(
            "[1, 2, 3]", "[ 2,2 , 011 ]", "[]", "[1, two]", "[1234567890]", "[1] => [2]"
        )
        topic, payload = self.pick(
            *[("user_subscription", json.dumps(fields))] * 3,
            ("deal_urls", f"now => {self.crawl_url()}  =>{pages} "),
        )
        return {
            "message_id": message_id,
            "topic": topic,
            "partition_no": self.randrange(4),
            "produced_at": event["received_at"],
            "consumed_at": self.moment() if topic == "deal_urls" else None,
            "payload": self.pick(*[payload] * 8, payload[:-3], "", None),
        }

    def interaction(self, event_id: int) -> dict:
        return {
            "event_id": event_id,
            "received_at": self.moment(),
            "event_time": self.pick(*[self.moment()] * 15, None),
            "user_id": self.pick(1, 1, None, *self.sample(range(2, 25), 5)),
            "deal_id": self.deal_id(),
            "category": self.choice(_SLUGS),
            "action_type": self.pick(
                "view", "favorite", "favorite", "purchase", "PURCHASE", None
            ),
        }

    def profile(self, user_id: int) -> dict:
        time_uuid = str(uuid.UUID(fields=(self.getrandbits(32), 7, 0x11EE, 0x80, 0, 1)))
        return {
            "user_id": user_id,
            "full_name": self.choice(_NAMES),
            "time_of_creation": self.pick(
                *[time_uuid] * 8,
                time_uuid.upper(),
                time_uuid[:-1],
                f" {time_uuid}",
                None,
            ),
            "zip_code": self.pick(
                "00123", "00123", "00124", "00125", "00126", "123", "", None
            ),
        }


def write_tables(folder: Path, tables: dict[str, list]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, fields in TABLE_SCHEMAS.items():
        schema = pa.schema(
            {field: _ARROW_TYPES[data_type] for field, data_type in fields.items()}
        )
        rows = [
            row if isinstance(row, dict) else dict(zip(fields, row))
            for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def _generate_crawl_pages(generator: _RandomDataGenerator) -> list[tuple]:
    """Generate repeated crawls of two all-category feeds, including out-of-range pages."""
    urls = [
        f"feed?per_page=100;market={market};page={page}"
        for market in "ab"
        for page in (0, 1, 2, "03", 100, 101)
    ]
    return [
        (
            page_id,
            url,
            generator.moment(),
            generator.pick(*[200] * 8, 500),
            generator.page_body(),
        )
        for page_id, url in enumerate(urls * 10, 1000)
    ]


def write(folder: Path, seed: int = 0) -> str:
    """Generate the edge-case tables and write them to ``folder``."""
    generator = _RandomDataGenerator(seed)
    messages = [generator.message(message_id) for message_id in range(400)]
    messages += [
        generator.message(n) | {"id": n, "merchant_id": 1 + n % 2}
        for n in range(400, 520)
    ]
    for message in messages[::2]:
        message["updated_at"] = message["ingested_at"].strftime("2024-03-%dT%H:%M:%SZ")
    interactions = [generator.interaction(event_id) for event_id in range(600)]
    suffixes = ["", "", ";page=1", ";page=2", ";page=3", ";page=11", ";page=x"]
    return write_tables(
        folder,
        {
            "categories": _CATEGORIES,
            "wide_deals": messages + messages[:30],
            "narrow_deals": [
                deal for _ in range(200) for deal in generator.narrow_deals()
            ],
            "merchant_records": [
                {"line_no": line_no} | generator.merchant() for line_no in range(120)
            ],
            "feed_pages": [
                (
                    page_id,
                    generator.crawl_url() + generator.choice(suffixes),
                    generator.moment(),
                    generator.pick(*[200] * 8, 399, 400, None),
                    generator.page_body(),
                )
                for page_id in range(120)
            ]
            + _generate_crawl_pages(_RandomDataGenerator(seed + 1)),
            "topic_messages": [
                generator.topic_message(message_id) for message_id in range(200)
            ],
            "archive_lines": [
                (n, f"{n % 3}.dat", generator.moment(), generator.raw_line())
                for n in range(200)
            ],
            "index_hits": [
                (
                    f"h{n // 2}",
                    ("old", "new")[n % 2],
                    generator.pick(*[generator.raw_line()] * 9, None),
                )
                for n in range(80)
            ],
            "subscriptions": [
                generator.subscription(message_id) for message_id in range(400)
            ],
            "interactions": interactions + interactions[:40],
            "user_profiles": [generator.profile(user_id) for user_id in range(40)],
            "zip_locations": [
                (4, "00123", 10.02, 179.99, "East", "Dateline"),
                (5, "00123", 50.0, 8.0, "Twice", None),
                (1, "00123", 10.0, -999.0, "Broken", None),
                (2, "00124", 89.95, -20.0, ' "North", pole ', None),
                (3, "00125", 10.2, -179.9, None, None),
                (6, "00126", 0.01, 0.01, "", None),
                (7, None, 10.0, 10.0, "Nameless", None),
            ],
        },
    )
