"""The trading calendar shared by all tickers, with SQL expressions for session lookups."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from itertools import accumulate, groupby

from pyspark.sql import DataFrame

_EPOCH_ORDINAL = date(1970, 1, 1).toordinal()


def _constant_array(values: Iterable[int], element_type: str = "INT") -> str:
    """Build a SQL array that Spark constant-folds without parsing one expression per element."""
    return (
        f"try_cast(split('{','.join(map(str, values))}', ',') AS ARRAY<{element_type}>)"
    )


@dataclass(frozen=True)
class TradingCalendar:
    """Trading sessions in ascending order, indexed from 0.

    The calendar's size depends on the date range, not on the number of tickers or downloads. It is therefore embedded
    in query plans as constant arrays, making an as-of join with it an array lookup instead of a shuffle.
    The lookup bitmap uses one bit per day, so even the years 1 to 9999 need less than a megabyte.
    """

    sessions: tuple[date, ...]

    @classmethod
    def of(cls, quotes: DataFrame) -> "TradingCalendar":
        """Build a calendar from the distinct non-null values of ``trade_date``."""
        return cls(
            tuple(
                sorted(
                    day
                    for (day,) in quotes.select("trade_date")
                    .dropna()
                    .distinct()
                    .collect()
                )
            )
        )

    def __len__(self) -> int:
        return len(self.sessions)

    def next_session(self, date_expr: str) -> str:
        """Return SQL for the index of the first session on or after ``date_expr``.

        The result is null if the date is null or after the last session.
        """
        if not self.sessions:
            return "int(NULL)"
        day_offset = f"greatest(datediff({date_expr}, DATE '{self.sessions[0]}'), 0)"
        prefix_count, word = (
            f"get({array}, shiftright({day_offset}, 6))"
            for array in self._sessions_by_word
        )
        session_idx = (
            f"{prefix_count} + bit_count({word} & ~shiftleft(-1L, {day_offset} % 64))"
        )
        return f"IF({date_expr} <= DATE '{self.sessions[-1]}', {session_idx}, NULL)"

    def date_of(self, session_idx: str) -> str:
        """Return SQL for the session date at ``session_idx``. Out-of-range indices give null and never wrap around."""
        return f"date_from_unix_date(get({self._day_by_session}, {session_idx}))"

    def month_ends(self) -> "TradingCalendar":
        """Return a calendar containing only the last session of each month."""
        months = groupby(self.sessions, key=lambda day: (day.year, day.month))
        return TradingCalendar(tuple(max(days) for _, days in months))

    @cached_property
    def _day_by_session(self) -> str:
        return _constant_array(
            day.toordinal() - _EPOCH_ORDINAL for day in self.sessions
        )

    @cached_property
    def _sessions_by_word(self) -> tuple[str, str]:
        """SQL arrays of prior session counts and session bitmaps, per 64-day block from the first session."""
        day_offsets = [(day - self.sessions[0]).days for day in self.sessions]
        words = [0] * (day_offsets[-1] // 64 + 1)
        for offset in day_offsets:
            words[offset // 64] |= 1 << offset % 64
        signed_words = (word - (word >> 63 << 64) for word in words)
        return _constant_array(
            accumulate(map(int.bit_count, words), initial=0)
        ), _constant_array(signed_words, "BIGINT")
