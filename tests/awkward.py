"""Small synthetic tables that are dense in edge cases. Malformed text is intentional.

Rows are concentrated on a few keys, timestamps cluster around window, timeout and day boundaries,
and any field may be null, padded or case-swapped. Rows arrive at most ``MAX_OUT_OF_ORDERNESS`` late.
"""

import json
import random
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from eventlens.sources import feeds
from eventlens.sources.feeds import Feed
from tests.builders import make_arrow_table

MAX_OUT_OF_ORDERNESS = timedelta(seconds=90)
BOUNDARY_OFFSETS = (
    -7200,
    -3600,
    -1800,
    -960,
    -900,
    -600,
    -60,
    0,
    60,
    600,
    900,
    960,
    1800,
    3600,
    9000,
    86400,
)
INVALID_NUMBERS = (
    "",
    "x",
    "1.5",
    '"7"',
    "1e3",
    "٣",
    "9223372036854775808",
    "2147483648",
    "- 1",
    "7L",
)
INVALID_TIMESTAMPS = (
    "30/02/2024:00:00:00",
    "1/3/2024:00:00:00",
    "01/03/2024:24:00:00",
    "01/03/24:00:00:60",
)
INVALID_JSON_OBJECTS = (
    None,
    "",
    "null",
    "[{}]",
    '{"a":1} x',
    '{"a":1}{"a":2}',
    '{"a":1}],',
    "{'a':1}",
    "{",
)
JSON_VALUES = (
    None,
    "7",
    1.5,
    1.0,
    2**63,
    True,
    [],
    {},
    {"a": {"b": [1]}, "a.b": []},
    "é\n",
    -3,
)


class EdgeCaseTables:
    """Generates edge-case tables with timestamps around a given midnight."""

    def __init__(self, midnight: datetime, seed: int = 7) -> None:
        self.midnight = midnight
        self.seed = seed
        self.random = random.Random()
        self._makers: dict[str, tuple[int, Callable[[datetime], tuple]]] = {
            feeds.BEHAVIOR.name: (900, self._behavior),
            feeds.AD_CLICKS.name: (1100, self._click),
            feeds.LOGINS.name: (900, self._login),
            feeds.ORDERS.name: (700, self._order),
            feeds.RECEIPTS.name: (300, self._receipt),
            feeds.MARKETING.name: (500, self._marketing),
            feeds.ACCESS_LOG.name: (500, self._log_line),
            feeds.USAGE_MESSAGES.name: (400, self._usage),
            feeds.DEVICE_MESSAGES.name: (300, self._device),
            feeds.CSV_LINES.name: (700, self._csv_line),
        }

    def table(self, feed: Feed) -> pa.Table:
        """Generate the feed's rows in arrival order."""
        self.random.seed(f"{self.seed} {feed.name}")
        count, make_row = self._makers[feed.name]
        arrivals = []
        for _ in range(count):
            ts = self._time()
            row = make_row(ts)
            for _ in range(self._pick(*[1] * 15, 2)):
                arrivals.append(
                    (ts + MAX_OUT_OF_ORDERNESS * self.random.random() ** 8, row)
                )
        rows, seq = [], -(2**44)
        for _, row in sorted(arrivals, key=lambda arrival: arrival[0]):
            seq += self._pick(1, 1, 2, 2**20, 2**23, 2**39)
            is_redelivered = feed.raw_column == "message" and self._chance(0.05)
            rows += [(seq, *row)] * (1 + is_redelivered)
        return make_arrow_table(feed, rows)

    def write(self, folder: Path) -> Path:
        for feed in (*feeds.FEEDS.values(), feeds.CSV_LINES):
            pq.write_table(self.table(feed), feed.path(str(folder)))
        return folder

    def _pick(self, *values):
        return self.random.choice(values)

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def _time(self) -> datetime:
        offset = self._pick(*range(-6, 7), -0.000001, 1.5, self.random.randrange(900))
        return self.midnight + timedelta(seconds=self._pick(*BOUNDARY_OFFSETS) + offset)

    def _soiled(self, *values) -> tuple:
        def maybe_corrupt(value):
            if isinstance(value, str) and self._chance(0.1):
                return self._pick(
                    f" {value}", f"\t{value}\r", f"{value}\xa0", value.swapcase(), ""
                )
            return None if self._chance(0.02) else value

        return tuple(map(maybe_corrupt, values))

    def _user(self) -> int:
        return self._pick(1, 1, 1, 1, 2, 3, 4, 5, 0, -17, 2**63 - 1, -(2**63))

    def _behavior(self, ts: datetime) -> tuple:
        event_type = self._pick("pv", "pv", "pv", "pv", "fav", "cart", "buy", "a,b")
        user_id = self._user()
        item_id = self._pick(1, 1, *range(9))
        return self._soiled(user_id, item_id, self._pick(1, 2, 3), event_type, ts)

    def _click(self, ts: datetime) -> tuple:
        location = self._pick("north", "south"), self._pick("port", "hill")
        return self._soiled(
            self._user(), self._pick(1, 1, 1, 1, 1, 1, 2), *location, ts
        )

    def _login(self, ts: datetime) -> tuple:
        event_type = self._pick("fail", "fail", "fail", "fail", "success")
        return self._soiled(
            self._user(), self._pick("10.0.0.1", "10.0.0.2", "::a"), event_type, ts
        )

    def _transaction(self) -> str:
        return self._pick("000", f"t{self.random.randrange(40)}")

    def _order(self, ts: datetime) -> tuple:
        order_id = self._pick(0, self.random.randrange(120), self.random.randrange(120))
        event_type = self._pick("create", "create", "pay", "pay", "refund")
        return self._soiled(
            order_id,
            event_type,
            "" if event_type == "create" else self._transaction(),
            ts,
        )

    def _receipt(self, ts: datetime) -> tuple:
        return self._soiled(self._transaction(), self._pick("card", "wallet"), ts)

    def _marketing(self, ts: datetime) -> tuple:
        event_type = self._pick("CLICK", "DOWNLOAD", "INSTALL", "UNINSTALL")
        user_id = self._pick(
            "zero", f"u{self.random.randrange(40)}", f"u{self.random.randrange(40)}"
        )
        return self._soiled(user_id, event_type, self._pick("store", "商店"), ts)

    def _log_line(self, ts: datetime) -> tuple:
        year_fmt = self._pick("%Y", "%y") if ts.year >= 2000 else "%Y"
        time = (
            self._pick(*INVALID_TIMESTAMPS)
            if self._chance(0.05)
            else f"{ts:%d/%m/{year_fmt}:%H:%M:%S}"
        )
        url = self._pick(
            "/", "/", "/a", "/A?q=1", "/￿", "/😀", f"/{self.random.randrange(30)}"
        )
        client_ip = f"10.0.0.{self._pick(1, self.random.randrange(30))}"
        tokens = self._soiled(
            client_ip, "-", "-", time, "+0800", "GET", url, "HTTP/1.1"
        )
        return self._soiled(
            " ".join(token or "" for token in tokens[: self._pick(7, 7, 8, 8, 6)])
        )

    def _json_object(self, **fields) -> dict:
        if self._chance(0.1):
            fields[self._pick("extra", *fields)] = self._pick(*JSON_VALUES)
        if self._chance(0.05):
            key = self._pick(*fields)
            fields[key.upper()] = fields.pop(key)
        return fields

    def _message(self, payload: dict) -> tuple:
        if self._chance(0.08):
            return (self._pick(*INVALID_JSON_OBJECTS),)
        text = json.dumps(
            payload, sort_keys=self._chance(0.5), ensure_ascii=self._chance(0.5)
        )
        return (self._pick(text, text, f" \n{text}\r\n"),)

    def _usage(self, ts: datetime) -> tuple:
        def make_entry():
            package = self._pick(*"abcdeféF")
            active_time = self._pick(1, 2, -1, 2**40)
            entry = self._json_object(package=package, activetime=active_time)
            return self._pick(None, 5) if self._chance(0.03) else entry

        data = [make_entry() for _ in range(self._pick(0, 1, 2, 4))]
        return self._message(
            self._json_object(userId=self._user(), day=f"{ts:%F}", data=data)
        )

    def _device(self, ts: datetime) -> tuple:
        tid = self._pick("", " t", f"t{self.random.randrange(60)}")
        sdk = self._pick("1", "2", "")
        device = self._json_object(tid=tid, os=self._pick("x", "X"), sdk=sdk)
        return self._message(
            self._json_object(host="h", ts=self._user(), device=device, time=5)
        )

    def _csv_line(self, ts: datetime) -> tuple:
        feed = self._pick(feeds.BEHAVIOR, feeds.BEHAVIOR, *feeds.CSV_FEEDS)
        values = (*self._makers[feed.name][1](ts)[:-1], int(ts.timestamp()))
        fields = ["" if value is None else str(value) for value in values]
        index = self.random.randrange(len(fields))
        if self._chance(0.25):
            valid_forms = (
                f" {fields[index]}\r",
                f"+{fields[index]}",
                f"{'0' * 25}{fields[index]}",
            )
            fields[index] = self._pick(*INVALID_NUMBERS, *valid_forms, "253402300800")
        line = self._pick(
            *[",".join(fields)] * 25, ",".join(fields[1:]), ",".join(fields * 2), " "
        )
        name = feed.name.upper() if self._chance(0.01) else feed.name
        return (
            name,
            f"file-{self.random.randrange(150)}",
            None if self._chance(0.01) else line,
        )
