"""Small edge-case tables with nulls, duplicates, ties, type mismatches, and a hot key holding a third of all rows.

All data, including the deliberately corrupted payloads, is synthetic.
"""

import json
import math
from random import Random

from tests.support.rows import at, message, response

NAMES = [
    None,
    "",
    "  ",
    "Alpha Field",
    "alpha field ",
    "ALPHA FIELT",
    "Alpha  Feld",
    "\u00a0Bravo\tStrip\u2003",
    "Ce\u0301dre",
    "Cédre",
    "Cedre",
    'Say "hi"\\ /\n\x01',
    "Дельта",
    "дельфа",
    "空港 🛫",
    "空港 🛬",
    "true",
    "[old] Echo",
    "x" * 3000 + "a",
    "x" * 3000 + "bcd",
]
ICAO_CODES = [
    None,
    "",
    " ",
    "ab12",
    " AB12 ",
    "AB12",
    "AB12\n",
    "ÄBCD",
    "äbcd",
    "TOOLONGCODE",
]
IATA_CODES = [None] * 12 + ["", " ", "abc", "ABC", "XYZ"]
COUNTRIES = [
    None,
    "",
    "AA",
    "AA",
    "AA",
    "AA",
    "aa",
    " AA ",
    "BB",
    "CC",
    "DD",
    "ZZ",
    "É",
    "E\u0301",
    "\uffff",
    "😀",
]
TYPES = [None, -1, 0, *range(1, 23)]
ELEVATIONS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -9999,
    -500,
    -250,
    -1,
    -0.0,
    0,
    249.75,
    250,
    9000,
    9000.5,
]
FLAGS = [None, True, False]
EDITORS = [None, "", "robot", "robot", "robot", "Robot", "ana", "bo"]
TIMES = [
    None,
    "",
    "31/01/2024",
    "2024-02-30T00:00:00Z",
    "2024-01-31 10:00:00Z",
    "2024-01-31T10:00:00",
    "2024-01-31T24:00:00Z",
    "2024-01-31T10:00:00.1234567Z",
    "2024-01-31T10:00:00Z\n",
    "2023-10-31T23:59:59.999999Z",
    "2024-01-31T23:00:00Z",
    "2024-02-01T01:00:00+02:00",
    "2024-01-31T23:30:00Z",
    "2024-02-01T00:00:00.000001Z",
    "2024-01-31T20:00:00-04:30",
    "2024-02-29T12:00:00.5Z",
    "2024-06-01T00:00:00Z",
]
INVALID_POSITIONS = [
    (None, 5),
    (5, None),
    (0, 0),
    (-0.0, 0),
    (181, 5),
    (5, -90.5),
    (math.nan, 5),
    (5, math.inf),
]
# Clusters on the antimeridian, at both poles, at the origin and inside the countries defined below.
CLUSTER_CENTRES = [
    (180, 10),
    (0, 89.9),
    (100, -89.9),
    (0, 0),
    (12, 12),
    (19, 18),
    (35, 5),
    (-60, -30),
]
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "{}",
    "[]",
    "<html>Bad gateway</html>",
    '{"items":[{"_id":"cut"},{"_id":',
    '{"items":[{"_id":"whole","icaoCode":"X"},{"_id":"half","icaoCode":"X"',
    '{"page":1,"items":[]',
    '{"items":null}',
    '{"items":[]}',
    '{"items":{}}',
    '{"items":"[]"}',
    '{"items":[null]}',
    '{"Items":[{"_id":"case","icaoCode":"X"}]}',
    '[{"items":[{"_id":"boxed","icaoCode":"X"}]}]',
    '{"_id":"bare","icaoCode":"X"}',
    '{"message":"slow \\"down\\""}',
    '{"limit":"5","totalCount":2147483648,"totalPages":1.5,"page":true,"items":[]}',
]
WRONG_TYPES = [
    {"_id": 12},
    {"_id": True},
    {"name": {"en": "x"}},
    {"country": ["AA"]},
    {"type": "3"},
    {"type": 2.5},
    {"type": 2**31},
    {"private": "yes"},
    {"ppr": 1},
    {"magneticDeclination": "1.5"},
    {"magneticDeclination": "NaN"},
    {"geometry": "here"},
    {"geometry": {"coordinates": ["1", 2]}},
    {"geometry": {"coordinates": 5}},
    {"elevation": []},
    {"elevation": {"value": "7", "unit": 1}},
    {"runways": 2},
    {"runways": [1, "a", None, []]},
    {"trafficType": [1, "x", 2]},
    {"icaoCode": 1234},
    {"icaoCode": False},
    {"__v": "2"},
    {"ICAOCODE": "UP"},
    {"frequencies": [{"mhz": 118.5}]},
]


class _RowGenerator(Random):
    """Generates pseudo-random rows that are deterministic for a given seed."""

    def airport_id(self, id_cardinality: int) -> str | None:
        if self.random() < 1 / 3:
            return "hot"
        return self.choice(
            [
                None,
                "",
                "12",
                "Hot",
                "hot ",
                *(f"id{n:03d}" for n in range(id_cardinality)),
            ]
        )

    def position(self) -> tuple[float | None, float | None]:
        if self.random() < 0.1:
            return self.choice(INVALID_POSITIONS)
        if self.random() < 0.1:
            return 12.0, 12.0
        longitude, latitude = self.choice(CLUSTER_CENTRES)
        longitude_offset = self.uniform(-0.3, 0.3) / math.cos(math.radians(latitude))
        return (
            longitude + longitude_offset + 180
        ) % 360 - 180, latitude + self.uniform(-0.09, 0.09)

    def elevation(self) -> float | None:
        return (
            self.choice(ELEVATIONS) if self.random() < 0.3 else self.randrange(2400) / 4
        )

    def icao(self) -> str | None:
        return (
            self.choice(ICAO_CODES)
            if self.random() < 0.2
            else f"K{self.randrange(5000):04d}"
        )

    def flat_row(self, id_cardinality: int) -> dict:
        longitude, latitude = self.position()
        return {
            "airport_id": self.airport_id(id_cardinality),
            "name": self.choice(NAMES),
            "icao": self.icao(),
            "iata": self.choice(IATA_CODES),
            "country": self.choice(COUNTRIES),
            "longitude": longitude,
            "latitude": latitude,
            "airport_type": self.choice(TYPES),
            "runway_count": self.choice([None, -1, 0, 1, 3]),
            **{
                name: self.elevation()
                for name in (
                    "elevation_meters",
                    "mag_declination",
                    "geoid_height",
                    "hae",
                )
            },
            **{
                name: self.choice(FLAGS)
                for name in ("ppr", "is_private", "skydive_activity", "winch_only")
            },
            **{name: self.choice(TIMES) for name in ("created_at", "updated_at")},
            **{name: self.choice(EDITORS) for name in ("created_by", "updated_by")},
        }

    def document(self, id_cardinality: int) -> dict:
        elevation = self.elevation()
        runway = {"designator": "09", "meters": self.randrange(3000)}
        fields = {
            "_id": self.airport_id(id_cardinality),
            "name": self.choice(NAMES[:-2]),
            "type": self.choice(TYPES),
            "trafficType": self.choice([None, [], [None], [0], [1, 0, 1], [2, None]]),
            "magneticDeclination": self.elevation(),
            "country": self.choice(COUNTRIES),
            "geometry": {
                "type": "Point",
                "coordinates": [*self.position(), 7][: self.choice([0, 1, 2, 2, 2, 3])],
            },
            "elevation": {
                "value": elevation,
                "unit": self.choice([None, 0, 0, 1, 6]),
                "referenceDatum": 1,
            },
            "elevationGeoid": {
                "geoidHeight": 10,
                "hae": self.choice([(elevation or 0) + 11, self.elevation()]),
            },
            "runways": self.choice(
                [None, [], [None], [{}], [runway], [runway, None, {"meters": 5}]]
            ),
            "__v": self.choice([None, 0, 1, 2]),
            "icaoCode": self.icao(),
            "iataCode": self.choice(IATA_CODES),
            **{
                name: self.choice(FLAGS)
                for name in ("ppr", "private", "skydiveActivity", "winchOnly")
            },
            **{name: self.choice(TIMES) for name in ("createdAt", "updatedAt")},
            **{name: self.choice(EDITORS) for name in ("createdBy", "updatedBy")},
        }
        return {name: value for name, value in fields.items() if self.random() > 0.05}

    def item(self, id_cardinality: int) -> object:
        if self.random() < 0.02:
            return self.choice([None, 5, "text", [], {}])
        return self.document(id_cardinality) | (
            self.choice(WRONG_TYPES) if self.random() < 0.15 else {}
        )

    def payload(self, id_cardinality: int, **pagination: object) -> str:
        items = [self.item(id_cardinality) for _ in range(self.randrange(12))]
        # JSON cannot represent NaN or infinity, so replace them with null.
        sanitized = json.loads(
            json.dumps({**pagination, "items": items}), parse_constant=lambda _: None
        )
        return json.dumps(
            sanitized, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )

    def messages(self) -> list[dict]:
        payloads = [
            *MALFORMED_PAYLOADS,
            b"\xff\xfe{}",
            b'{"items":[{"_id":"\xe9","icaoCode":"X"}]}',
        ]
        payloads += [self.payload(900, limit=10, page=n) for n in range(200)]
        records = [
            {
                "payload": payload,
                "msg_key": self.choice([None, "", "AA", "AA", "BB"]),
                "msg_time": at(
                    self.choice([-2 * 86_400, 0, 0, 0, 3600, 30_000])
                    + 30 * self.randrange(40)
                ),
                "request_id": self.choice([None, 30, self.randrange(100)]),
            }
            for payload in payloads
        ]
        records += self.sample(records, 30)
        self.shuffle(records)
        positions = [
            (partition, offset + 2**33 * (partition == 7))
            for partition in (0, 1, 7)
            for offset in range(95)
        ]
        return [
            message(0, **columns) | {"msg_partition": partition, "msg_offset": offset}
            for columns, (partition, offset) in zip(
                records, self.sample(positions, len(records))
            )
        ]

    def responses(self) -> list[dict]:
        rows = []
        for poll_id in range(24):
            url = f"https://catalogue.example/airports?country={poll_id % 3}"
            page_count = self.choice([1, 1, 2, 3])
            for page_no in self.choices(range(1, page_count + 2), k=2 * page_count + 1):
                reported_pages = self.choice(
                    [page_count] * 12 + [None, 0, -1, "2", page_count + 1]
                )
                valid_body = self.payload(
                    150,
                    totalPages=reported_pages,
                    totalCount=self.randrange(40),
                    page=page_no,
                    nextPage=None,
                )
                body = (
                    self.choice(MALFORMED_PAYLOADS)
                    if self.random() < 0.2
                    else valid_body
                )
                request = {
                    "poll_id": poll_id // 2 if poll_id < 4 else poll_id,
                    "feed_url": url,
                    "page_no": page_no,
                }
                status = self.choice([200] * 8 + [None, 429, 500])
                fetched_at = at(30 * self.randrange(20))
                rows.append(
                    response(
                        len(rows),
                        body,
                        **request,
                        status_code=status,
                        fetched_at=fetched_at,
                    )
                )
        return rows

    def deliveries(self) -> list[dict]:
        documents = [
            self.document(30) if self.random() > 0.02 else None for _ in range(400)
        ]
        documents += [
            doc and doc | {"updatedAt": self.choice(TIMES)}
            for doc in self.sample(documents, 100)
        ]
        rows = [
            {
                "delivery_id": 3 * n,
                "received_at": at(43_200 * self.randrange(-100, 20)),
                "doc": doc,
            }
            for n, doc in enumerate(documents)
        ]
        return rows + self.sample(rows, 20) + [rows[7]] * 50


def _make_border(
    *vertices: tuple[float | None, float | None] | None
) -> list[dict | None]:
    return [
        vertex and {"longitude": vertex[0], "latitude": vertex[1]}
        for vertex in vertices
    ]


def _make_countries() -> list[dict]:
    borders = {
        "AA": _make_border((10, 10), (20, 10), (20, 20), (12.1, 11.97), (10, 20)),
        "BB": _make_border((11.9, 11), (40, 0), (40, 19)),
        "CC": _make_border((179.9, 9), (180, 9), (180, 11), (179.9, 11)),
        "DD": _make_border((-61, -31), (-59, -29), (-61, -29), (-59, -31)),
        "EE": None,
        "FF": _make_border((-1, -1), (1, 1)),
        "GG": _make_border((-1, -1), (1, -1), None, (0, 1)),
        "HH": _make_border((-1, -1), (1, -1), (1, None), (0, 1)),
    }
    regions = {"AA": "North", "BB": "North", "CC": "South"}
    return [
        {
            "country": code,
            "country_name": f"Land {code}",
            "world_region": regions.get(code),
            "border": border,
        }
        for code, border in borders.items()
    ]


def _make_category_rules() -> list[dict]:
    rules = [
        ("size", [1, 2, 2, None], None),
        ("size", [2, 3, 3], "Large"),
        ("size", [1, 3, 4], "Small"),
        ("size", [5], "Inconnu"),
        ("Size", None, "Never"),
        ("empty", [], "Never"),
        ("all", [code for code in TYPES if code is not None], ""),
    ]
    return [
        dict(zip(("rule_id", "scheme", "type_codes", "category"), (n, *rule)))
        for n, rule in enumerate(rules)
    ]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Return the generated rows for every table, keyed by table name."""
    generator = _RowGenerator(seed)
    airports = [generator.flat_row(400) for _ in range(500)]
    airports += [
        row | {"airport_id": None} for row in airports[:4]
    ] * 2 + generator.sample(airports, 30)
    bad_fields = {
        "country": "bb",
        "longitude": 5,
        "latitude": 35,
        "elevation_meters": 100,
        "geoid_height": 0,
        "hae": 30,
    }
    airports.append(airports[0] | bad_fields)
    incoming_rows = [
        generator.flat_row(generator.choice([20, 600])) for _ in range(300)
    ]
    batch_rows = [
        row
        | {
            "row_id": -n,
            "epoch_id": generator.choice([0, 1, 5]),
            "icao": row["icao"] or "",
        }
        for n, row in enumerate(incoming_rows)
    ]
    return {
        "airports": airports,
        "airport_batches": batch_rows,
        "airport_messages": generator.messages(),
        "api_responses": generator.responses(),
        "airport_documents": generator.deliveries(),
        "countries": _make_countries(),
        "category_rules": _make_category_rules(),
    }
