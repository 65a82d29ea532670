"""Eigenvalues and eigenvectors of integer scatter matrices, from their exact characteristic polynomial.

The matrices are symmetric and positive semidefinite, so all roots are real and none
is negative. Nothing here rounds before the eigenvectors are turned into doubles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal, localcontext

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

#: Roots closer than this many bits of their size count as one root of higher multiplicity.
SEPARATION_BITS = 110
ROOT_BITS = 170
DIGITS = 60


def primes_below(top: int, count: int) -> list[int]:
    """The ``count`` greatest primes below ``top``, by a sieve over the end of the range."""
    span = max(1_000, int(count * math.log(top) * 1.5))
    divisors = np.ones(math.isqrt(top) + 1, bool)
    divisors[:2] = False
    for p in range(2, math.isqrt(len(divisors)) + 1):
        if divisors[p]:
            divisors[p * p :: p] = False
    prime = np.ones(span, bool)
    for p in np.flatnonzero(divisors).tolist():
        prime[-(top - span) % p :: p] = False
    found = (np.flatnonzero(prime)[::-1] + top - span).tolist()
    return found[:count] if len(found) >= count else primes_below(top, 2 * count)[:count]


def hessenberg(a: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Matrices similar to ``a`` (one for each prime in ``p``) that are zero below the first subdiagonal."""
    a, each, mod = a.copy(), np.arange(len(p)), p[:, None, None]
    for k in range(a.shape[1] - 2):
        pivot = k + 1 + (a[:, k + 1 :, k] != 0).argmax(axis=1)
        a[each, pivot], a[:, k + 1] = a[:, k + 1].copy(), a[each, pivot]
        column = a[each, :, pivot]
        a[each, :, pivot] = a[:, :, k + 1]
        a[:, :, k + 1] = column
        # A column that is zero below the diagonal needs no elimination: its factors are 0.
        inverse = np.array([pow(int(x), -1, int(q)) if x else 0 for x, q in zip(a[:, k + 1, k], p, strict=True)])
        factors = a[:, k + 2 :, k] * inverse[:, None] % p[:, None]
        a[:, k + 2 :] = (a[:, k + 2 :] - factors[:, :, None] * a[:, None, k + 1] % mod) % mod
        a[:, :, k + 1] = (a[:, :, k + 1] + (a[:, :, k + 2 :] * factors[:, None] % mod).sum(axis=2)) % p[:, None]
    return a


def polynomials_modulo(matrix: np.ndarray, primes: list[int]) -> np.ndarray:
    """The characteristic polynomial modulo each prime, lowest power first."""
    p, size = np.array(primes, np.int64), len(matrix)
    h = hessenberg(np.stack([(matrix % q).astype(np.int64) for q in primes]), p)
    mod = p[:, None]
    found = np.zeros((size + 1, len(primes), size + 1), np.int64)  # found[k]: of the leading k x k block
    found[0, :, 0] = 1
    for k in range(size):
        found[k + 1, :, 1:] = found[k, :, :-1]
        found[k + 1] -= h[:, k, k, None] * found[k] % mod
        chain = np.ones(len(primes), np.int64)
        for i in range(k - 1, -1, -1):
            chain = chain * h[:, i + 1, i] % p
            found[k + 1] -= (chain * h[:, i, k] % p)[:, None] * found[i] % mod
        found[k + 1] %= mod
    return found[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """The exact coefficients of det(t I - matrix), lowest power first.

    ``matrix`` is an object array of Python integers. The tasks reduce it modulo one
    prime after the other; the remainders then give the whole coefficients. The
    greatest coefficient is bounded by the trace, and so is the number of primes.
    """
    size = len(matrix)
    bound = (1 + -(-int(matrix.trace()) // size)) ** size
    primes = primes_below(2**31, bound.bit_length() // 30 + 2)

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 32):
                some = batch["prime"].iloc[start : start + 32].tolist()
                yield pd.DataFrame({"prime": some, "remainders": list(polynomials_modulo(matrix, some))})

    tasks = max(1, min(len(primes) // 8, spark.sparkContext.defaultParallelism))
    dealt = spark.createDataFrame([(q,) for q in primes], "prime long").repartition(tasks)
    rows = dealt.mapInPandas(reduce, "prime long, remainders array<long>").collect()
    whole = math.prod(primes)
    weights = [whole // row.prime * pow(whole // row.prime, -1, row.prime) for row in rows]
    sums = (sum(w * row.remainders[k] for w, row in zip(weights, rows, strict=True)) % whole for k in range(size + 1))
    # Coefficients alternate in sign, so those that are negative are known.
    return [c if (size - k) % 2 == 0 else -(-c % whole) for k, c in enumerate(sums)]


def at_scale(polynomial: list[int], scale: int) -> list[int]:
    """The polynomial whose roots are ``2 ** scale`` times as large."""
    return [c << scale * (len(polynomial) - 1 - k) for k, c in enumerate(polynomial)]


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots exceed ``point``: where all roots are real, the changes of sign after moving it to 0."""
    moved = polynomial[:]
    for first in range(len(moved) - 1):
        for k in range(len(moved) - 2, first - 1, -1):
            moved[k] += point * moved[k + 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def sign_at(polynomial: list[int], point: int) -> int:
    value = 0
    for c in reversed(polynomial):
        value = value * point + c
    return (value > 0) - (value < 0)


def greatest_roots(polynomial: list[int], count: int) -> list[tuple[Decimal, int]]:
    """The ``count`` greatest roots above 0 (all, if fewer), each with its multiplicity, in falling order."""
    top = 1 << (abs(polynomial[-2]).bit_length() + 1)  # above the sum of all roots
    waiting, found = [(0, top, 0, roots_above(polynomial, 0), 0)], []
    while waiting and sum(m for _, m in found) < count:
        low, high, scale, n, above = waiting.pop()  # n roots in (low, high], ``above`` beyond
        if n == 0:
            continue
        if n == 1 or (high - low) << SEPARATION_BITS < low:
            found.append((_narrowed(polynomial, low, high, scale, above) if n == 1 else _middle(low, high, scale), n))
            continue
        if high - low == 1:
            low, high, scale = 2 * low, 2 * high, scale + 1
        middle = (low + high) // 2
        upper = roots_above(at_scale(polynomial, scale), middle) - above
        waiting += [(low, middle, scale, n - upper, above + upper), (middle, high, scale, upper, above)]
    return found


def _middle(low: int, high: int, scale: int) -> Decimal:
    with localcontext(prec=DIGITS):
        return Decimal(low + high) / Decimal(2 ** (scale + 1))


def _narrowed(polynomial: list[int], low: int, high: int, scale: int, above: int) -> Decimal:
    """The only root in (low, high], which ``above`` roots exceed: halve the range by the sign at its middle."""
    steps = max(0, ROOT_BITS - high.bit_length() + 1)
    low, high, scaled = low << steps, high << steps, at_scale(polynomial, scale + steps)
    right = 1 if above % 2 == 0 else -1
    while high - low > 1 and (high - low) << ROOT_BITS > low:
        middle = (low + high) // 2
        if sign_at(scaled, middle) == -right:
            low = middle
        else:
            high = middle
    return _middle(low, high, scale + steps)


def eigenvectors(matrix: np.ndarray, value: Decimal, multiplicity: int) -> np.ndarray:
    """Orthonormal rows that span the null space of matrix - value I, by inverse iteration."""
    with localcontext(prec=DIGITS):
        size = len(matrix)
        a = np.array([[Decimal(x) for x in row] for row in matrix.tolist()], object)
        a[np.diag_indices(size)] -= value
        tiny = value.scaleb(-DIGITS)
        order = list(range(size))
        for k in range(size):
            pivot = k + int(np.argmax(np.abs(a[k:, k])))
            a[[k, pivot]], order[k], order[pivot] = a[[pivot, k]], order[pivot], order[k]
            if not a[k, k]:
                a[k, k] = tiny
            a[k + 1 :, k] /= a[k, k]
            a[k + 1 :, k + 1 :] -= np.outer(a[k + 1 :, k], a[k, k + 1 :])
        rng = np.random.default_rng(0)
        found = np.array([[Decimal(int(x)) for x in rng.integers(-99, 100, size)] for _ in range(multiplicity)], object)
        for _ in range(3):
            for i in range(multiplicity):
                v = found[i][order]
                for k in range(size):
                    v[k + 1 :] -= a[k + 1 :, k] * v[k]
                for k in range(size - 1, -1, -1):
                    v[k] /= a[k, k]
                    v[:k] -= a[:k, k] * v[k]
                for _ in range(2):
                    for other in found[:i]:
                        v = v - other * (v @ other)
                    v = v / (v @ v).sqrt()
                found[i] = v
        return found
