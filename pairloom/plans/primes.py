"""Select and validate the prime that sizes the grid and affine layouts."""

import itertools
from collections import Counter


class NoFittingPrime(ValueError):
    """The record count has no square factor, so the grid layout cannot be sized for it."""


def _factorize(number: int) -> Counter[int]:
    """Return the prime factors of ``number`` with their exponents; empty for numbers below 2."""
    factors: Counter[int] = Counter()
    divisor = 2
    while divisor * divisor <= number:
        if number % divisor:
            divisor += 1
        else:
            factors[divisor] += 1
            number //= divisor
    if number > 1:
        factors[number] += 1
    return factors


def require_prime(number: int) -> None:
    """Raise ``ValueError`` if ``number`` is not prime, since the layout would miss some pairs."""
    if number not in _factorize(number):
        raise ValueError(f"the layout needs a prime, and {number} is not one")


def prime_at_least(number: int) -> int:
    """Return the smallest prime greater than or equal to ``number``."""
    return next(
        value for value in itertools.count(number) if value in _factorize(value)
    )


def find_fitting_prime(records: int, default: int | None = None) -> int:
    """Return the largest prime whose square divides ``records``, or else ``default`` if given."""
    prime = max(
        (base for base, power in _factorize(records).items() if power > 1),
        default=default,
    )
    if prime is None:
        raise NoFittingPrime(
            f"no prime fits {records} records: its square must divide the count"
        )
    return prime
