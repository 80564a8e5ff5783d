"""Synthetic edge-case tables with low-cardinality values that force collisions. Malformed strings are intentional."""

import json
from datetime import UTC, date, datetime, timedelta
from random import Random

from staylens.rules import STAGE_EVENTS
from tests.building import DAY, HOUR, MINUTE, make_registry_entry, make_event_param

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
TEXTS = (None, "", " ", "a", "B", 'x,"y"\n', "ｚ", "😀")
DATASETS = ("site_101", "site_101", "site_101", "b/1%", "", "off", "stray")
USERS = (None, "", "ｚ", "😀", *(f"u{i}" for i in range(50)))
EVENT_NAMES = (
    *(name for stage in STAGE_EVENTS for name in stage),
    *["page_view"] * 8,
    "Purchase",
    "scroll",
    "",
)
DAYS = "20240123 20240124 20240229 20240301 20240331 20240401 20240817 20241231 20250124 20250125".split()
INVALID_DAYS = (
    None,
    "",
    "20240230",
    "20230229",
    "2024-03-01",
    "20240301\n",
    "２０２４０３０１",
    "00000101",
)
EDGE_CASE_DAYS = (*INVALID_DAYS, "19991231", "20990101")
SHORT_EVENT_GAPS = (0, 0, 1, 10 * MINUTE, 30 * MINUTE, 30 * MINUTE + 1)
EVENT_GAPS = (
    *SHORT_EVENT_GAPS,
    HOUR,
    HOUR + 1,
    4 * HOUR - 1,
    4 * HOUR,
    30 * DAY,
    30 * DAY + 1,
)
PARAMETER_VALUES = {
    "source": (None, "", "(direct)", "search", "mail", "a / b", "😀", 3),
    "medium": (None, "", "cpm", "display_cpm", "CPM", "cpc", "ｚ", 1.5),
    "Medium": ("cpm",),
    "age": (None, "", "18-24", "25-34", 30),
    "gender": TEXTS,
    "item_id": (None, "", "p1", "p2"),
    "transaction_id": (None, "", "t1", "t2"),
    "value": (None, "12", 0, 100, -20, 99.5),
    "engagement_time_msec": (None, "5", 0, 7, 1200, 3.0),
    None: ("x",),
}
LOCATIONS = (
    *(
        f"https://inn.example{path}"
        for path in (
            "",
            "/",
            "/",
            "/a",
            "/a",
            "/a?q=/b",
            "/A",
            "/b#c",
            "/b",
            "/お 宿\n",
        )
    ),
    "http://inn.example:8080?x",
    "HTTP://inn.example/a",
    "/relative",
    None,
)


def _generate_event_params(rng: Random) -> list | None:
    if rng.random() < 0.1:
        return rng.choice((None, []))
    keys = rng.choices(list(PARAMETER_VALUES), k=rng.randint(0, 8))
    entries = [make_event_param(key, rng.choice(PARAMETER_VALUES[key])) for key in keys]
    entries += [
        make_event_param("page_location", rng.choice(LOCATIONS))
        for _ in range(rng.choice((0, 1, 1, 1, 2)))
    ]
    if rng.random() < 0.1:
        entries.append(rng.choice((None, {"key": "medium", "value": None})))
    rng.shuffle(entries)
    return entries


def _generate_event(rng: Random, dataset: str, user: str | None, day: str) -> dict:
    midnight = datetime.strptime(day, "%Y%m%d").replace(tzinfo=UTC)
    traffic_source = {
        "source": rng.choice(TEXTS),
        "medium": rng.choice(("cpm", *TEXTS)),
    }
    return {
        "dataset": dataset,
        "table_suffix": rng.choices(
            (day, f"intraday_{day}", f"{day}_old", rng.choice(DAYS)), (30, 1, 1, 2)
        )[0],
        "event_date": day if rng.random() < 0.94 else rng.choice(EDGE_CASE_DAYS),
        "event_timestamp": int(midnight.timestamp()) * 1_000_000
        + rng.choice(EVENT_GAPS),
        "event_name": rng.choice(EVENT_NAMES),
        "user_pseudo_id": user,
        "user_id": (
            rng.choice(("", *(f"m{i}" for i in range(40))))
            if rng.random() < 0.06
            else None
        ),
        "event_params": _generate_event_params(rng),
        "traffic_source": rng.choice((None, traffic_source, traffic_source)),
        "geo": rng.choice((None, {"city": rng.choice(TEXTS)})),
        "device": rng.choice(
            (
                None,
                {
                    "category": rng.choice(
                        (None, "mobile", "tablet", "(not set)", "(all)")
                    )
                },
            )
        ),
        "exported_at": midnight
        + timedelta(hours=rng.choice((0, 24, 24.001, 63, 64, 900))),
    }


def _generate_events(rng: Random, num_visits: int) -> list[dict]:
    rows = []
    for _ in range(num_visits):
        visit = rng.choice(DATASETS), rng.choice(USERS), rng.choice(DAYS)
        rows += [_generate_event(rng, *visit) for _ in range(rng.choice((1, 2, 4, 20)))]
    delay = timedelta(days=200)
    reexported_rows = [
        row | {"exported_at": row["exported_at"] + delay}
        for row in rng.sample(rows, num_visits // 5)
    ]
    return rows + reexported_rows + rng.sample(rows, num_visits // 5)


def _generate_export_line(rng: Random, row: dict) -> str:
    fields = {
        name: value
        for name, value in row.items()
        if name not in ("dataset", "table_suffix", "exported_at")
    }
    fields["event_timestamp"] = rng.choices(
        (7, "8", "-9", None, "n/a", 1.5, 2**63), (9, 9, 1, 1, 1, 1, 1)
    )[0]
    schema_mismatches = (
        {"geo": "nowhere"},
        {"event_params": 5},
        {"event_name": None},
        {"extra": [{}]},
    )
    fields |= rng.choice(({}, {}, {}, *schema_mismatches))
    text = json.dumps(
        fields, ensure_ascii=rng.random() < 0.5, indent=rng.choice((None, None, 1))
    )
    malformed_lines = (
        "",
        "null",
        "[]",
        f"[{text}]",
        text[:-1],
        text[1:],
        f"{text} x",
        text + text,
        text.replace('"', "'"),
    )
    return text if rng.random() < 0.8 else rng.choice(malformed_lines)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = Random(seed)
    crawler_events = [
        _generate_event(rng, "site_101", "crawler", day)
        for day in ("20240301", "20240817")
        for _ in range(150)
    ]
    tag_outage_events = [
        _generate_event(rng, "site_101", user, "20240610") | {"event_name": "scroll"}
        for user in USERS
    ]
    suffixes = (
        "20250129",
        "20250130",
        "20250210",
        "intraday_20250201",
        "intraday_20250210",
    )
    shards = (
        *(f"events_{suffix}" for suffix in suffixes),
        "20250201",
        "x_20250201",
        "",
    )
    return {
        "web_events": _generate_events(rng, 300) + crawler_events + tag_outage_events,
        "restated_events": _generate_events(rng, 20),
        "export_lines": [
            (
                line_number,
                row["dataset"],
                rng.choice(shards),
                _generate_export_line(rng, row),
            )
            for line_number, row in enumerate(_generate_events(rng, 60))
        ],
        "property_registry": [
            make_registry_entry(
                9,
                "site_101",
                dataset_name="Hollowmarl Domes",
                dataset_description='two\r\nlines, "quoted" ',
            ),
            make_registry_entry(
                -1,
                "site_101",
                dataset_name=None,
                table_prefix="",
                dataset_description=None,
            ),
            make_registry_entry(2, "b/1%", dataset_name="Hollowmarl Domes"),
            make_registry_entry(3, "", dataset_name=""),
            make_registry_entry(4, "off", enabled=None, dataset_name="Galdrift Marina"),
            make_registry_entry(5, "site_101", enabled=False, dataset_name=""),
            make_registry_entry(6, None, dataset_name="😀"),
            make_registry_entry(7, "silent", table_prefix=None),
        ],
        "registry_configs": [
            (0, '[{"enabled": "true", "x": [1]}, {"enabled": 1}, {}]', "z", None),
            (
                1,
                '[{"name": "A", "dataset": "a", "enabled": true}, {"name": "A", "dataset": "a"}]',
                "z",
                None,
            ),
            (2, '{"name": "A", "dataset": "a"}', "z", None),
            (3, '[{"name": "A"}, null]', None, None),
            (4, '[{"name": "A"}] trailing', None, None),
            (5, '["{}"]', None, None),
            (6, " ", "z", None),
            (7, "[]", "z", None),
            (8, "", 'q"\n', ""),
            (9, None, "z", "hits_"),
            (10, None, "", "hits_"),
        ],
        "run_requests": [
            (1, "monthly", date(2024, 3, 31), 1),
            (2, "quarterly", date(2025, 1, 24), None),
            (3, None, date(2024, 2, 29), 12),
            (4, "", date(2024, 8, 17), 0),
            (5, "all", date(2024, 12, 31), 10),
            (6, "all", date(2024, 12, 31), 10),
            (7, "Monthly", date(2024, 12, 31), 1),
            (8, "monthly", None, 1),
            (9, "monthly", date(2024, 12, 31), -1),
        ],
    }
