"""Integer range predicates that let a Parquet scan skip row groups and pages."""

from collections.abc import Iterable
from itertools import accumulate

MAX_RANGES = 64


def build_range_predicate(
    column: str, ranges: Iterable[tuple[int | None, int | None]], min_gap: int
) -> str:
    """Build a SQL predicate that matches a superset of the given inclusive ranges.

    ``(None, None)`` matches null. Ranges are merged into at most ``MAX_RANGES``, excluding only
    the widest gaps of at least ``min_gap``.
    """
    ranges = set(ranges)
    predicates = [f"{column} IS NULL"] if (None, None) in ranges else []
    if sorted_ranges := sorted(ranges - {(None, None)}):
        lower_bounds = [bounds[0] for bounds in sorted_ranges]
        upper_bounds = [*accumulate((bounds[1] for bounds in sorted_ranges), max)]
        gaps = sorted(
            (lower_bounds[i] - upper_bounds[i - 1], i)
            for i in range(1, len(sorted_ranges))
        )
        split_indices = sorted(i for gap, i in gaps[1 - MAX_RANGES :] if gap >= min_gap)
        predicates += (
            f"{column} >= {lower_bounds[start]}L AND {column} <= {upper_bounds[end - 1]}L"
            for start, end in zip(
                [0, *split_indices], [*split_indices, len(sorted_ranges)]
            )
        )
    return " OR ".join(predicates) or "false"
