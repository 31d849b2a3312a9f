"""Layouts that replicate numbered records to keys ``(k1, k2)`` to co-locate pairs of records.

Each layout trades off the replication factor against the bucket size per key:

=======  ======  ===========  =====================================================
layout   copies  bucket size  co-located pairs
=======  ======  ===========  =====================================================
naive    n - 1   2            all, once
grouped  g - 1   2n / g       all; pairs within a group occur g - 1 times
grid     p + 1   1 to n/p+p   only about one in p
affine   p + 1   n / p        all; pairs within a cell occur p + 1 times
=======  ======  ===========  =====================================================

A layout is a sequence of SQL expressions, each using columns derived earlier. ``pos`` (1..n)
determines ``cell``, which identifies records sent to the same keys. ``cell`` and ``turn`` (the
0-based replica index) determine ``k1`` and ``k2``. A replica's position in its bucket and the
bucket size are computed from the same values, so no bucket has to be sorted or held by one task,
regardless of its size.
"""

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pairloom.plans.primes import find_fitting_prime, require_prime

SCHEMES = ("naive", "grouped", "grid", "affine")
DEFAULT_GROUPS = 30
DEFAULT_PRIME = 5

# Overhead per replica in bytes: a key of two 4-byte integers, plus a record id when tagged.
UNTAGGED_OVERHEAD = 8
TAGGED_OVERHEAD = 12


@dataclass(frozen=True)
class Layout(ABC):
    """Base class for replication layouts. ``records`` is the number of input records."""

    scheme: ClassVar[str]
    overhead: ClassVar[int] = TAGGED_OVERHEAD

    records: int

    @property
    @abstractmethod
    def replication(self) -> int:
        """The number of replicas of each record."""

    @property
    @abstractmethod
    def keys(self) -> int:
        """The maximum number of keys that can receive a replica."""

    @property
    @abstractmethod
    def cell(self) -> str:
        """SQL expression for the cell id, shared by records sent to the same keys."""

    @property
    @abstractmethod
    def key(self) -> tuple[str, str]:
        """SQL expressions for a replica's ``k1`` and ``k2``."""

    @property
    @abstractmethod
    def slot(self) -> str:
        """SQL expression for a replica's 1-based position in its bucket, by ascending ``pos``."""

    @property
    @abstractmethod
    def bucket_size(self) -> str:
        """SQL expression for the number of replicas in the key's bucket."""

    @property
    def is_wide(self) -> str:
        """SQL predicate for whether the key's bucket grows with the input size."""
        return "true"

    @property
    def is_home(self) -> str:
        """SQL predicate for whether this is the key that owns pairs within the replica's cell."""
        raise ValueError(f"the {self.scheme} layout does not bring every pair together")

    @property
    def stops(self) -> int:
        """The number of steps needed for every cell to use each of its replica indexes once."""
        return self.replication

    def turn_at(self, step: str) -> str:
        """Return SQL for a cell's replica index at 0-based ``step``, or ``replication`` if none."""
        return step

    def last_pos_in(self, num_keys: int) -> int:
        """Return an upper bound on ``pos`` for records sent to the first ``num_keys`` keys."""
        return self.records


@dataclass(frozen=True)
class GroupedLayout(Layout):
    """A layout that groups consecutive records and assigns one key to each pair of groups."""

    scheme = "grouped"

    groups: int = DEFAULT_GROUPS

    def __post_init__(self) -> None:
        if self.groups < 1:
            raise ValueError(f"the layout needs at least one group, got {self.groups}")

    @property
    def group_size(self) -> int:
        """The number of records in a full group. Trailing groups may be partial or empty."""
        return max(1, -(-self.records // self.groups))

    @property
    def replication(self) -> int:
        return self.groups - 1

    @property
    def keys(self) -> int:
        return math.comb(self.groups, 2)

    @property
    def cell(self) -> str:
        return f"(pos - 1) div {self.group_size} + 1"

    @property
    def key(self) -> tuple[str, str]:
        other_group = f"(cell + turn) % {self.groups} + 1"
        return f"least(cell, {other_group})", f"greatest(cell, {other_group})"

    @property
    def slot(self) -> str:
        return f"(pos - 1) % {self.group_size} + 1 + if(cell = k1, 0, {self._size_of('k1')})"

    @property
    def bucket_size(self) -> str:
        return f"{self._size_of('k1')} + {self._size_of('k2')}"

    @property
    def is_home(self) -> str:
        return "turn = 0"

    @property
    def stops(self) -> int:
        return self.groups

    def turn_at(self, step: str) -> str:
        # The step identifies the other group, so all cells pair with groups in the same order.
        return f"pmod({step} - cell, {self.groups})"

    def last_pos_in(self, num_keys: int) -> int:
        return min(self.records, (num_keys + 1) * self.group_size)

    def _size_of(self, group: str) -> str:
        remaining = f"{self.records} - ({group} - 1) * {self.group_size}"
        return f"greatest(0, least({self.group_size}, {remaining}))"


class NaiveLayout(GroupedLayout):
    """A layout with one group per record, so each pair has its own key and replicas need no id."""

    scheme = "naive"
    overhead = UNTAGGED_OVERHEAD

    def __init__(self, records: int) -> None:
        super().__init__(records, max(1, records))

    @property
    def is_wide(self) -> str:
        return "false"


@dataclass(frozen=True)
class PrimeLayout(Layout):
    """A layout parameterized by a prime ``p``, with a replication factor of ``p + 1``."""

    prime: int = DEFAULT_PRIME

    def __post_init__(self) -> None:
        require_prime(self.prime)

    @property
    def replication(self) -> int:
        return self.prime + 1


class GridLayout(PrimeLayout):
    """A ``p``-column grid that sends each record to its row's keys and its column's diagonal key.

    Most pairs are never co-located, so this layout supports replication, bucket collection and
    measurement, but not joins.
    """

    scheme = "grid"

    @property
    def keys(self) -> int:
        return (self.records // self.prime + 2) * self.prime

    @property
    def cell(self) -> str:
        return "pos"

    @property
    def key(self) -> tuple[str, str]:
        p = self.prime
        return (
            f"if(turn < {p}, cell div {p}, cell % {p})",
            f"if(turn < {p}, turn, cell % {p})",
        )

    @property
    def slot(self) -> str:
        # If a record's row and column map to the same key, the row replica takes the earlier slot.
        return self._copies_up_to("pos", f"if(turn < {self.prime}, pos - 1, pos)")

    @property
    def bucket_size(self) -> str:
        return self._copies_up_to(f"{self.records}L", f"{self.records}L")

    @property
    def is_wide(self) -> str:
        return "k1 = k2"

    def _copies_up_to(self, last_in_row: str, last_in_column: str) -> str:
        """Return SQL counting the key's row and column replicas up to the given positions."""
        p = self.prime
        by_row = f"least({last_in_row}, k1 * {p} + {p - 1}) - greatest(1, k1 * {p}) + 1"
        by_column = f"({last_in_column} + pmod(-k2, {p})) div {p}"
        return f"greatest(0, {by_row}) + if(k1 = k2, {by_column}, 0)"


class AffineLayout(PrimeLayout):
    """A layout whose cells are the points and keys are the lines of an affine plane modulo ``p``.

    Any two points lie on exactly one line, so every pair is co-located with near-minimal
    replication for the bucket size (Afrati and Ullman, "Matching Bounds for the All-Pairs MapReduce
    Problem").
    """

    scheme = "affine"

    @property
    def keys(self) -> int:
        return self.prime * (self.prime + 1)

    @property
    def cell(self) -> str:
        return f"(pos - 1) % {self.prime**2}"

    @property
    def key(self) -> tuple[str, str]:
        p = self.prime
        return (
            "turn",
            f"if(turn < {p}, (cell % {p} + turn * (cell div {p})) % {p}, cell div {p})",
        )

    @property
    def slot(self) -> str:
        p = self.prime
        return (
            f"(pos - 1) div {p * p} * {p} + if(k1 < {p}, cell div {p}, cell % {p}) + 1"
        )

    @property
    def bucket_size(self) -> str:
        p = self.prime
        full_planes, rest = divmod(self.records, p * p)
        sloped_count = (
            f"{rest // p} + if(pmod(k2 - k1 * {rest // p}, {p}) < {rest % p}, 1, 0)"
        )
        vertical_count = f"greatest(0, least({p}, {rest} - k2 * {p}))"
        return f"{full_planes * p}L + if(k1 < {p}, {sloped_count}, {vertical_count})"

    @property
    def is_home(self) -> str:
        return f"turn = cell % {self.replication}"


def layout_for(
    scheme: str, records: int, groups: int = DEFAULT_GROUPS, prime: int | None = None
) -> Layout:
    """Create the layout for ``scheme``.

    ``prime`` defaults to the largest prime whose square divides ``records``. If there is none, the
    affine layout falls back to 5 and the grid layout raises ``NoFittingPrime``.
    """
    if scheme == "naive":
        return NaiveLayout(records)
    if scheme == "grouped":
        return GroupedLayout(records, groups)
    if scheme == "grid":
        return GridLayout(
            records, find_fitting_prime(records) if prime is None else prime
        )
    if scheme == "affine":
        resolved_prime = (
            find_fitting_prime(records, DEFAULT_PRIME) if prime is None else prime
        )
        return AffineLayout(records, resolved_prime)
    raise ValueError(f"unknown scheme {scheme!r}; choose from {', '.join(SCHEMES)}")
