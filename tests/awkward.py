"""Small edge-case tables with ties, nulls, duplicates, hot keys and boundary values.

All data, including the deliberately corrupted text, is synthetic.
"""

import datetime as dt
import json
import random
from pathlib import Path

from rollcall.schema import COUNT_KEYS, FLAT_COLUMNS, MESSAGE, leaf_path
from tests.support import UTC, add_file

START = dt.datetime(2024, 2, 25, 22, tzinfo=UTC)
START_MS = int(START.timestamp()) * 1_000
NUM_FILES_PER_TABLE = 3

_NAMES = ["Chess", "chess", " Chess ", "Café", "Café", "\U0001f3b2 ￮", 'a"b\\\n\t', ""]
_RESPONSES = (
    ["yes"] * 12 + ["no"] * 6 + ["Yes", "yes ", "\tyes", "waitlist", "NO", "", None]
)
_INVALID_TIMESTAMPS = [
    "",
    "soon",
    "-5",
    "1.5",
    "17000000000000",
    "1700000000000\n",
    "٣",
    "0",
    "007",
    None,
]
_GUESTS = ["0", "0", "1", "2", "999", "1000", "-1", "two", "", " 1", None]
_CITIES = [
    ("us", "NY", "York"),
    ("US", "NY", " York"),
    ("gb", None, "York"),
    ("gb", "", "York"),
    (" ", None, None),
    (None, None, None),
]
_COORDINATES = [
    *((f"{40.7 + step * 0.002:.4f}", "-74.0") for step in range(-3, 6)),
    *[
        ("40.7", "-74.0004"),
        ("40.7", "-74.0"),
        ("40.704", "-74.001"),
        ("040.7005", "-74"),
    ],
    *[
        ("-0.05", "179.9998"),
        ("-0.05", "-179.9998"),
        ("-0.0501", "180"),
        ("-0.05", "-180.000"),
    ],
    *[("90", "10"), ("90.0", "-170"), ("89.9996", "0"), ("0", "0.1"), ("-0.1", "-0.0")],
    *[("0", "0"), ("-0.0", "0.00"), ("90.1", "5"), ("5", "181")],
    *[("1e1", "5"), (".5", "5"), (None, "5")],
]
_VENUE_NAMES = [
    "Town Hall",
    "town hall",
    "TownHal",
    "Town Halls!",
    "Town H🎲ll",
    "ab",
    "x",
    " ",
]
_ARRIVAL_MINUTES = [0, 1, 6.5, 12, 17.5, 20, 40, 41, 60, 90, 95, 120, 125.5, 3_000]
_EDGE_CASE_LINES = [
    *["null", "42", '"hi"', "true", "[1]"],
    *["", " \t", "{", "{'a': 1}", '{"a": 1,}', "<p>"],
]


class _DataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, values):
        return self.random.choice(values)

    def rarely(self, probability: float = 0.04) -> bool:
        return self.random.random() < probability

    def identifier(self, cardinality: int) -> str | None:
        """Generate a skewed id: a third are one hot key, and ids overlap across entity types."""
        if self.rarely():
            return self.pick([None, "", "01"])
        return "1" if self.rarely(1 / 3) else str(self.random.randrange(cardinality))

    def millis(self, step_minutes: int, num_steps: int) -> str | None:
        if self.rarely(0.08):
            return self.pick(_INVALID_TIMESTAMPS)
        aligned_ms = START_MS + self.random.randrange(num_steps) * step_minutes * 60_000
        return str(aligned_ms + self.pick([0, 0, 0, 1, -1]))

    def topics(self, group_id: str | None) -> list | None:
        if self.rarely(0.08):
            return self.pick([None, [], [None]])
        group_rng = random.Random(group_id or "")
        keys = group_rng.choices(
            ["a", "b", "c", "d", "e", "A", "é", "", None], k=group_rng.randrange(1, 9)
        )
        group_topics = [
            {"urlkey": key, "topic_name": self.pick([key, "Name", None])}
            for key in keys
        ]
        return group_topics + [None] * self.rarely(0.2)

    def message(self) -> dict:
        if self.rarely(0.02):
            return dict.fromkeys(MESSAGE.names)
        group_id = self.identifier(24)
        group_rng = self.random if self.rarely(0.08) else random.Random(group_id or "")
        country, state, city = group_rng.choice(_CITIES)
        lat, lon = self.pick(_COORDINATES)
        message = {
            "venue": {
                "venue_name": self.pick([*_VENUE_NAMES, None]),
                "lon": lon,
                "lat": lat,
                "venue_id": self.identifier(50),
            },
            "visibility": self.pick(["public", "private"]),
            "response": self.pick(_RESPONSES),
            "guests": self.pick(_GUESTS),
            "member": {
                "member_id": self.identifier(120),
                "member_name": self.pick(_NAMES),
            },
            "rsvp_id": self.identifier(150),
            "mtime": self.millis(10, 12) if self.rarely(0.6) else self.millis(30, 120),
            "event": {
                "event_name": self.pick([*_NAMES, None, "long " * 2_000]),
                "event_id": self.identifier(40),
                "time": self.millis(60, 12),
            },
            "group": {
                "group_topics": self.topics(group_id),
                "group_city": city,
                "group_country": country,
                "group_id": group_id,
                "group_name": group_rng.choice([*_NAMES, None]),
                "group_lon": group_rng.choice(["1.5", None]),
                "group_state": state,
                "group_lat": "2",
            },
        }
        return {
            name: None if self.rarely(0.02) else value
            for name, value in message.items()
        }

    def text(self, message: dict) -> str:
        """Serialize a message as feed JSON, with some unquoted numbers and malformed values."""
        if self.rarely(0.08):
            return self.pick(_EDGE_CASE_LINES)
        fields = dict(message)
        for name in ("rsvp_id", "mtime"):
            if fields[name] and fields[name].isascii() and fields[name].isdigit():
                fields[name] = self.pick([int, str])(fields[name])
        if self.rarely(0.15):
            name = self.pick(
                ["group", "venue", "response", "Response", "rsvp_id", "extra"]
            )
            fields[name] = self.pick(
                ["withheld", "{}", 7, 1.5, True, [[1], {"deep": [None]}]]
            )
        return json.dumps(fields, ensure_ascii=self.rarely(0.5))

    def instant(self, step_seconds: int, num_steps: int) -> dt.datetime:
        seconds = self.random.randrange(num_steps) * step_seconds
        return START + dt.timedelta(
            seconds=seconds, microseconds=self.pick([0, 0, 1, -1, 500])
        )


def _flatten_message(message: dict) -> dict:
    def get_leaf_value(name: str):
        value = message
        for field in leaf_path(name).split("."):
            value = (value or {}).get(field)
        return value

    return {name: get_leaf_value(name) for name in FLAT_COLUMNS}


def _generate_feed_and_topic(gen: _DataGenerator) -> tuple[list[dict], list[dict]]:
    messages = [gen.message() for _ in range(250)]
    lines = [
        {
            "line_id": index,
            "received_at": gen.instant(50, 12),
            "value": gen.text(message),
        }
        for index, message in enumerate(gen.random.choices(messages, k=200))
    ]
    records = [
        {
            "record_offset": index * gen.pick([1, 1, 1_000_003]),
            "partition_id": gen.pick([0, 0, 1, 7]),
            "topic": "rsvps",
            "value": (
                gen.pick([None, b"\xff{"])
                if gen.rarely()
                else gen.text(message).encode()
            ),
            "timestamp": gen.instant(10, 30) + dt.timedelta(minutes=index // 4),
            "timestamp_type": 0,
        }
        for index, message in enumerate(gen.random.choices(messages, k=400))
    ]
    return lines, records


def _generate_stored_messages(gen: _DataGenerator) -> list[dict]:
    messages = [gen.message() for _ in range(500)]
    rows = [
        {**message, "rsvp_group": message["group"], "message_id": index - 50}
        for index, message in enumerate(gen.random.choices(messages, k=600))
    ]
    for row in rows:
        row["timestamp"] = gen.instant(10, 4) + dt.timedelta(
            minutes=gen.pick(_ARRIVAL_MINUTES)
        )
    return rows + gen.random.choices(rows, k=60)


def _generate_archive(gen: _DataGenerator) -> list[dict]:
    documents = [
        {
            **_flatten_message(gen.message()),
            "batch_id": gen.pick([0, 0, 1, 2, 3]),
            "archived_at": archived_at,
        }
        for archived_at in (gen.instant(26 * 3600, 80) for _ in range(600))
    ]
    for index, document in enumerate(documents[:40]):
        event_start = document["archived_at"] + dt.timedelta(days=index % 9)
        document.update(
            group_id=f"g{index % 25}",
            event_id=f"e{index % 30}",
            time=str(int(event_start.timestamp()) * 1_000),
        )
    for document in gen.random.choices(
        [d for d in documents if d["batch_id"] < 2], k=80
    ):
        delay = dt.timedelta(seconds=gen.pick([0, 20, 40]))
        documents.append({**document, "archived_at": document["archived_at"] + delay})
    gen.random.shuffle(documents)
    return [{**document, "doc_id": index} for index, document in enumerate(documents)]


def _generate_count_log(gen: _DataGenerator) -> list[dict]:
    rsvps = [_flatten_message(gen.message()) for _ in range(60)]
    keys = [{name: rsvp[name] for name in COUNT_KEYS} for rsvp in rsvps]
    batch_ids = [0, 1, 2, 3, 5, 8, 9, 10, 11, 70_000, 70_001, 2**40]
    rows = [
        {
            **key,
            "response_count": gen.random.randrange(8),
            "batch_id": gen.pick(batch_ids),
        }
        for key in gen.random.choices(keys, k=250)
    ]
    return rows + gen.random.choices(rows, k=30)


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> None:
    """Write all five tables, each with its rows in random order and split across several files."""
    gen = _DataGenerator(seed)
    lines, records = _generate_feed_and_topic(gen)
    tables = {
        "feed_lines": lines,
        "topic_records": records,
        "rsvp_messages": _generate_stored_messages(gen),
        "rsvp_archive": _generate_archive(gen),
        "count_log": _generate_count_log(gen),
    }
    for name, rows in tables.items():
        gen.random.shuffle(rows)
        for part in range(NUM_FILES_PER_TABLE):
            add_file(data_dir, name, rows[part::NUM_FILES_PER_TABLE])
