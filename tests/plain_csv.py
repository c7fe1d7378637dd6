"""Pure Python reference implementation of landing file parsing, using the standard library's CSV reader."""

import csv
import io
import math
import re
from dataclasses import dataclass
from datetime import UTC, datetime
from decimal import Decimal

from starmart.schema import BRONZE_TYPES, LINE_COLUMNS


def parse_value(text: str | None, data_type: str):
    if not text or data_type == "string":
        return text or None
    if data_type in ("date", "timestamp"):
        if not re.fullmatch(
            r"\d{4}-\d\d-\d\d( (?!24)\d\d:\d\d:\d\d(\.\d{1,6})?)?", text, re.ASCII
        ):
            return None
        try:
            timestamp = datetime.fromisoformat(text).replace(tzinfo=UTC)
        except ValueError:
            return None
        return timestamp.date() if data_type == "date" else timestamp
    if not re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII
    ) or math.isinf(float(text)):
        return None
    if data_type == "double":
        return float(text)
    limit = 2**31 if data_type == "int" else 2**63
    number = Decimal(text)
    return int(number) if -limit <= number < limit and number == int(number) else None


@dataclass
class LandedFile:
    file_name: str
    modified_at: datetime
    content: str

    def __post_init__(self):
        header, *self.records = [
            row for row in csv.reader(io.StringIO(self.content, newline="")) if row
        ] or [[]]
        self.names = [name.strip().lower().replace(".", "_") for name in header]
        self.missing = [name for name in LINE_COLUMNS if name not in self.names]
        self.has_repeats = len(set(self.names)) < len(self.names)
        self.accepted = not self.missing and not self.has_repeats

    def texts(self) -> list[dict]:
        named_records = (dict(zip(self.names, record)) for record in self.records)
        return [
            {name: fields.get(name) or None for name in BRONZE_TYPES}
            for fields in named_records
        ]

    def lines(self) -> list[dict]:
        """Return typed rows, using the file name as a placeholder if the header has no ``batch_id`` column."""
        lineage_defaults = {
            "batch_id": self.file_name,
            "arrival_time": self.modified_at,
        }
        lineage_defaults = {
            name: value
            for name, value in lineage_defaults.items()
            if name not in self.names
        }
        return [
            {
                name: parse_value(text, BRONZE_TYPES[name])
                for name, text in record.items()
            }
            | lineage_defaults
            for record in self.texts()
        ]
