"""Load Parquet tables as lists of dicts, and provide the text and row helpers shared by the reference reports."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
import regex

SEOUL = ZoneInfo("Asia/Seoul")


class Tables:
    """Read tables sorted by their first column. ``overrides`` maps table names to rows to use instead of the files."""

    def __init__(self, data_dir: str, **overrides: list[dict]) -> None:
        self.data_dir = data_dir
        self._replaced = overrides

    def __getitem__(self, name: str) -> list[dict]:
        if name in self._replaced:
            return self._replaced[name]
        table = pq.read_table(f"{self.data_dir}/{name}.parquet")
        return table.sort_by(table.column_names[0]).to_pylist()

    def rules(self, rule_set: str) -> list[dict]:
        return [rule for rule in self["rule_book"] if rule["rule_set"] == rule_set]

    def terms(self, rule_set: str, label: str | None = None) -> list[str]:
        return [
            rule["term"]
            for rule in self.rules(rule_set)
            if label in (None, rule["label"])
        ]


def trim(text: str | None) -> str:
    return regex.sub(r"\A\p{White_Space}+|\p{White_Space}+\Z", "", text or "")


def squeeze(text: str | None) -> str:
    return regex.sub(r"\p{White_Space}+", " ", trim(text))


def group_rows(rows: Iterable[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def select_fields(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}


def deduplicate_by_key(
    rows: Iterable[dict], key: Callable[[dict], object]
) -> list[dict]:
    """Return the first row for each key. Rows with an empty key are all kept."""
    seen_keys, deduplicated = set(), []
    for row in rows:
        if not key(row) or key(row) not in seen_keys:
            seen_keys.add(key(row))
            deduplicated.append(row)
    return deduplicated
