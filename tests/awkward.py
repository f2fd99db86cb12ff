"""Generate small tables covering the edge cases that their schemas allow.

All data is synthetic, including the deliberately corrupted payloads. Values are sampled from small pools to produce
key collisions, tied and boundary timestamps, and a hot key that holds a third of the rows.
"""

import json
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from marketloom.sources.tables import SCHEMAS
from tests.support import make_arrow_table, at

NAN, INFINITY = float("nan"), float("inf")
IDS = [
    None,
    "",
    "-",
    "17",
    "P1",
    " p1",
    "s1",
    *(f"p{n}" for n in range(40)),
    *["hot"] * 24,
]
SKUS = [None, "", "-", "S1", "p1", *(f"s{n}" for n in range(90))]
USERS = [None, "", "17", "U1", "u1", "u2", "u3", "ю", *["shared"] * 4]
CATEGORIES = [None, "", " ", "Посуда", "посуда", "ПОСУДА ", "Toys", "toys", "a", "a:b"]
BRANDS = [None, "", "Vorluleqo", "vorluleqo", "Ёж", "b", ":b"]
WORDS = [
    "надёжный",
    "НАДЕЖНЫЙ",
    "red",
    "Red cup",
    "50%",
    "a_b",
    'say "hi"',
    "line\nbreak",
    "back\\u0041",
    "🙂",
    "",
    None,
]
FRAGMENTS = [None, "", " ", "e", "ё", "d c", "%", "_", "e\nb", "🙂", "b a"]
QUERIES = [
    *FRAGMENTS,
    "RED",
    "red ",
    "cup red",
    "red cup red",
    "надёжн",
    "toys",
    "zz",
    "tyos",
    "tos",
    "rex",
    "reed",
]
AMOUNTS = [None, 0.0, -5.0, 10.0, 99.5, 100.0, 2999.99, 3000.0, 1e7]
BUDGETS = [
    None,
    0,
    -5,
    10,
    99.5,
    3000,
    "100",
    "99.5",
    "cheap",
    "1e3",
    " 7",
    "",
    True,
    [1],
]
MALFORMED = [
    None,
    "",
    " ",
    "null",
    "7",
    '"ping"',
    "[]",
    "[{}]",
    '{"a": ',
    "{} junk",
    "{}{}",
    "{'a': 1}",
    "{},{}",
    "{}]",
]
MIDWEEK_OFFSET_SECONDS = 3.5 * 86400


def write_tables(output_dir: Path, seed: int = 7) -> str:
    """Write all tables to ``output_dir`` as Parquet and return its path."""
    rng = RowGenerator(seed)
    tables = {
        "catalog_products": [
            rng.catalog_row(ordinal) for ordinal in rng.sample(range(-20, 900), 160)
        ],
        "denylist": [rng.entry(seq) for seq in rng.sample(range(-5, 90), 22)],
        "denylist_edits": [rng.edit(edit_id) for edit_id in rng.sample(range(500), 70)],
        "product_log": rng.log("shop-products", 400, IDS, rng.product),
        "search_log": rng.log("client-searches", 300, USERS, rng.search),
        "request_log": rng.log("client-recommendations", 250, USERS, rng.request),
        "response_log": rng.log("recommendations-results", 200, USERS, rng.response),
        "shopper_calls": [
            rng.call(call_id) for call_id in rng.sample(range(-9, 900), 200)
        ],
        "archive_lines": [rng.archive_line(line_no) for line_no in range(200)],
        "metric_samples": rng.samples(),
        "alert_rules": RULES,
    }
    records = tables["product_log"] + tables["search_log"]
    tables["consumer_offsets"] = [
        rng.commit(commit_id, rng.choice(records))
        for commit_id in rng.sample(range(900), 300)
    ]
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_rule(
    name: str, kind: str, metric: str, hold_seconds: int, **overrides
) -> dict:
    defaults = {
        "severity": "warning",
        "summary": "{instance} and {instance}",
        "description": "{value} on {instance}",
    }
    return {
        "rule_name": name,
        "kind": kind,
        "metric": metric,
        "hold_seconds": hold_seconds,
        **defaults,
        **overrides,
    }


RULES = [
    make_rule("down", "equal", "up", 30, threshold=0.0, job_pattern="web|db-.*"),
    make_rule("piece", "equal", "up", 0, threshold=0.0, job_pattern="eb"),
    make_rule(
        "steady",
        "equal",
        "steady",
        20,
        threshold=1.0,
        severity=None,
        summary=None,
        description=None,
    ),
    make_rule("high", "above", "used", -15, threshold=5.0, area="heap"),
    make_rule("no_limit", "above", "used", 0),
    make_rule("full", "ratio", "used", 45, threshold=0.5, other_metric="limit"),
    make_rule("itself", "ratio", "used", 60, threshold=0.5, other_metric="used"),
    make_rule("no_divisor", "ratio", "used", 0, threshold=0.5),
    make_rule("short", "below", "used", 15, other_metric="limit", job_pattern="db-1"),
    make_rule("failing", "rate", "errors", 60, threshold=0.6),
    make_rule("unknown", "between", "up", 0, threshold=0.0),
]


class RowGenerator(Random):
    """Generates random rows for each table."""

    def seconds(self) -> float:
        base = self.choice(
            [
                0,
                1800,
                3600,
                5400,
                86400,
                2 * 86400,
                MIDWEEK_OFFSET_SECONDS,
                6 * 86400 + 9000,
                6 * 86400 + 19800,
            ]
        )
        return (
            base
            + self.choice([0, 0, 15, 30, 30, 60, 900])
            + self.choice([0, 0, 0, 0.0015, -0.000001])
        )

    def words(self) -> str | None:
        return self.choice(
            [self.choice(WORDS), " ".join(word or "" for word in self.sample(WORDS, 3))]
        )

    def sparse(self, **fields) -> dict:
        return {name: value for name, value in fields.items() if self.random() < 0.9}

    def keys(self) -> dict:
        return {"product_id": self.choice(IDS), "sku": self.choice(SKUS)}

    def listing(self) -> dict:
        return {
            **self.keys(),
            "name": self.words(),
            "description": self.words(),
            "category": self.choice(CATEGORIES),
            "brand": self.choice(BRANDS),
            "tags": self.choice([None, [], [None], self.sample(WORDS, 2)]),
            "store_id": self.choice([None, "", "a", "b", "c"]),
        }

    def catalog_row(self, ordinal: int) -> dict:
        price = {
            "amount": self.choice([*AMOUNTS, NAN, INFINITY, -INFINITY]),
            "currency": self.choice(["RUB", "RUB", None]),
        }
        return {
            **self.listing(),
            "ordinal": ordinal,
            "price": self.choice([price] * 9 + [None]),
            "stock": self.choice([None, {"available": 2**40, "reserved": None}]),
            "images": self.choice([None, [], [None, {"url": "x", "alt": None}]]),
            "specifications": self.choice(
                [None, [], [("max.load", None), ("цвет", "red")]]
            ),
        }

    def entry(self, seq: int) -> dict:
        keys = {
            "product_id": self.choice([None] * 20 + IDS[:20] + ["hot"]),
            "sku": self.choice([None] * 9 + SKUS[:20]),
        }
        return {
            "entry_seq": seq,
            **keys,
            "reason": self.choice(WORDS),
            "added_at": self.choice([None, 1.5, NAN]),
        }

    def edit(self, edit_id: int) -> dict:
        command = self.choice(["ban"] * 4 + ["unban"] * 2 + ["BAN"])
        return {
            **self.entry(0),
            "edit_id": edit_id,
            "edited_at": at(self.seconds()),
            "command": command,
        }

    def product(self) -> dict:
        price = self.sparse(
            amount=self.choice([*AMOUNTS, 10, "10", True]),
            currency=self.choice(["RUB", "RUB", None]),
        )
        edge_case_fields = self.choice(
            [{}] * 6
            + [
                {"product_id": 17},
                {"tags": "red"},
                {"promo": {"code": "Ё"}},
                {"filter_status": None},
                {"filter_passed_at": 1.5},
            ]
        )
        stock = self.choice(
            [None, "many", {"available": 3}, {"available": 0}, {"available": "3"}]
        )
        return self.sparse(
            **{**self.listing(), **edge_case_fields},
            price=self.choice([price] * 8 + ["10", [1]]),
            stock=stock,
        )

    def filters(self) -> dict:
        budget = self.choice([budget for budget in BUDGETS if isinstance(budget, str)])
        all_filters = {
            "category": self.choice(CATEGORIES),
            "brand": self.choice(BRANDS),
            "max_price": budget,
            "size": "L",
        }
        return dict(self.sample(sorted(all_filters.items()), self.randrange(4)))

    def search(self) -> dict:
        filters = self.choice([self.filters(), self.filters(), None, "none"])
        return self.sparse(
            user_id=self.choice([*USERS, 17]),
            query=self.choice(QUERIES),
            filters=filters,
            timestamp="soon",
        )

    def request(self) -> dict:
        preference_fields = self.sparse(
            category=self.choice(CATEGORIES),
            brand=self.choice(BRANDS),
            max_price=self.choice(BUDGETS),
        )
        preferences = self.choice([preference_fields] * 8 + [None, [], {}])
        return self.sparse(
            user_id=self.choice([*USERS, 17]),
            request_id=self.choice([None, "r1", "r2"]),
            preferences=preferences,
        )

    def response(self) -> dict:
        recommendations = [
            self.choice([self.keys()] * 6 + [None, 7]) for _ in range(self.randrange(4))
        ]
        return self.sparse(
            user_id=self.choice(USERS),
            recommendations=self.choice([recommendations] * 8 + [None, {}]),
        )

    def encoded(self, value) -> str:
        return json.dumps(
            value, ensure_ascii=self.random() < 0.3, indent=self.choice([None, None, 1])
        )

    def log(self, topic: str, size: int, keys: list, payload_factory) -> list[dict]:
        records = []
        for offset in sorted(self.sample(range(2 * size), size)):
            if records and self.random() < 0.15:
                message = self.choice(records[:3] + records[-3:])
            else:
                value = (
                    self.choice([*MALFORMED, "{}", " { } "])
                    if self.random() < 0.12
                    else self.encoded(payload_factory())
                )
                message = {
                    "msg_ts": at(self.seconds()),
                    "msg_key": self.choice(keys),
                    "msg_value": value,
                }
            records.append(
                {
                    **message,
                    "topic": topic,
                    "partition_no": self.choice([0, 0, 1, 7]),
                    "msg_offset": 2**33 + offset,
                }
            )
        return records

    def call(self, call_id: int) -> dict:
        return {
            "call_id": call_id,
            "called_at": at(self.seconds()),
            "user_id": self.choice(USERS),
            "command": self.choice(
                ["search"] * 4 + ["recommendations"] * 2 + ["Search"]
            ),
            "query_text": self.choice(QUERIES),
            "hit_limit": self.choice([None, None, -1, 0, 1, 3, 12, 2**31 - 1]),
            "filters": self.choice([None, *[list(self.filters().items())] * 3]),
            "category": self.choice(CATEGORIES),
            "brand": self.choice(BRANDS),
            "max_price": self.choice([*AMOUNTS, NAN, INFINITY]),
        }

    def archive_line(self, line_no: int) -> dict:
        metadata = {
            "topic": self.choice(
                ["shop-products", *["filtered-products"] * 3, "a/b c", None]
            ),
            "partition": self.choice([0, 0, 1, 1, "0"]),
            "offset": self.choice([*range(25), None, 1.5]),
            "timestamp": int(at(self.seconds()).timestamp() * 1000),
            "key": self.choice(IDS),
        }
        data = self.choice([self.product()] * 6 + [None, 7, [1], {}])
        text = json.dumps(
            self.sparse(
                broker_metadata=metadata,
                data=data,
                written_at="2025-03-10T00:00:00.000500",
            )
        )
        text = self.choice([text] * 9 + [text[:-1], text + text, ""])
        return {
            "file_name": self.choice(["b.jsonl", "a.jsonl"]),
            "line_no": line_no,
            "line_text": text,
        }

    def commit(self, commit_id: int, log_record: dict) -> dict:
        return {
            "commit_id": commit_id,
            "group_id": self.choice(["", "a", "a", "A"]),
            "topic": self.choice([log_record["topic"]] * 9 + ["unknown"]),
            "partition_no": log_record["partition_no"],
            "committed_offset": self.choice(
                [None, -1, 0, 10**6, *[log_record["msg_offset"]] * 4]
            ),
            "committed_at": at(self.seconds()),
        }

    def samples(self) -> list[dict]:
        targets = [
            ("web", "w$1", None),
            ("db-1", "d\\1", "heap"),
            ("db-1", "d\\1", None),
            ("db-2", "d\\1", ""),
        ]
        levels_by_metric = {
            "up": [0.0, 1.0],
            "used": [2.0, 5.0, 6.0, 9.0],
            "limit": [0.0, 10.0, 10.0],
            "errors": [0.0, 5.0, 40.0],
        }
        rows = []

        def add_sample(
            metric: str, target: tuple, offset_seconds: float, value: float | None
        ) -> None:
            rows.append(
                dict(
                    zip(
                        SCHEMAS["metric_samples"].names,
                        (metric, *target, at(offset_seconds), value),
                    )
                )
            )

        for target in targets:
            for metric, choices in levels_by_metric.items():
                offset_seconds, level, total = 0.0, self.choice(choices), 0.0
                while offset_seconds < 4000:
                    level = self.choice([level] * 7 + [self.choice(choices)])
                    total = self.choice([total] * 30 + [0.0]) + level
                    value = total if metric == "errors" else level
                    add_sample(
                        metric,
                        target,
                        offset_seconds,
                        self.choice([value] * 40 + [None, NAN, INFINITY]),
                    )
                    offset_seconds += self.choice(
                        [0, 2.5, 10, 15, 15, 15] * 20 + [40, 700]
                    )
        for offset_seconds in range(0, 12000, 15):
            for target in targets[: 1 if offset_seconds < 4000 else 3]:
                add_sample("steady", target, offset_seconds, 1.0)
        self.shuffle(rows)
        return rows
