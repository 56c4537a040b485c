"""Successive copies of one dataset, the newest of which is the dataset.

A job writes a new copy to a folder of its own and then publishes it with a marker file, named by the
copy's number alone: of two runs that made the same copy the second fails instead of undoing the
first. Until then readers keep the previous copy. Superseded copies can be expired by age.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tidemark.sources.files import delete, exists, names_in, read_text, write_text


def _date(text: str) -> dt.date | None:
    return dt.date.fromisoformat(text) if text else None


@dataclass(frozen=True)
class Copy:
    """One copy: its number, folder, the last snapshot or log day in it, when it was published, its rows."""

    number: int
    location: str
    up_to: dt.date | None = None
    published_on: dt.date | None = None
    rows: int | None = None


class Copies:
    """The copies that the marker files in ``markers`` name."""

    def __init__(self, spark: SparkSession, markers: str):
        self.spark = spark
        self.markers = markers
        self._written: set[str] = set()

    def _names(self) -> list[str]:
        return sorted((name for name in names_in(self.spark, self.markers) if name.isdigit()), key=int)

    def _read(self, name: str) -> Copy:
        location, *rest = read_text(self.spark, f"{self.markers}/{name}").split("\n")
        up_to, published_on, rows = [*rest, "", "", ""][:3]
        return Copy(int(name), location, _date(up_to), _date(published_on), int(rows) if rows else None)

    def all(self) -> list[Copy]:
        """Every copy ever published, oldest first, expired ones included."""
        return [self._read(name) for name in self._names()]

    def newest(self) -> Copy | None:
        """The copy that is the dataset, or None before the first."""
        names = self._names()
        return self._read(names[-1]) if names else None

    def next_number(self) -> int:
        names = self._names()
        return int(names[-1]) + 1 if names else 0

    def publish(self, copy: Copy, written_here: bool = False) -> None:
        """Make ``copy`` the dataset; with ``written_here`` this object wrote its folder and may expire it."""
        text = [copy.location, copy.up_to or "", copy.published_on or dt.date.today(), "" if copy.rows is None else copy.rows]
        write_text(self.spark, f"{self.markers}/{copy.number:06d}", "\n".join(map(str, text)))
        if written_here:
            self._written.add(copy.location)

    def expired(self, today: dt.date, age_days: int) -> list[Copy]:
        """Copies whose successor was published more than ``age_days`` before ``today``; never the newest."""
        copies, limit = self.all(), today - dt.timedelta(days=age_days)
        return [old for old, new in zip(copies, copies[1:]) if new.published_on is not None and new.published_on < limit]

    def expire(self, today: dt.date, age_days: int) -> list[Copy]:
        """Delete the files of the expired copies and return those deleted now.

        Only folders that this object wrote are deleted: an adopted dataset belongs to its owner.
        :meth:`expired` names the copies of other runs for whoever cleans up after them.
        """
        found = [copy for copy in self.expired(today, age_days) if copy.location in self._written]
        return [copy for copy in found if delete(self.spark, copy.location)]

    def is_deleted(self, copy: Copy) -> bool:
        return not exists(self.spark, copy.location)
