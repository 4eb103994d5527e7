"""Characteristic polynomials and eigenvectors of symmetric integer matrices, exactly.

The polynomial is found modulo many primes, each by reducing the matrix to Hessenberg
form, and put together by the Chinese remainder theorem. All its roots are real, so by
Descartes' rule the changes of sign in p(x + a) are exactly the roots above a, repeated
ones included. Halving intervals by this count finds every root to any precision.
Solving with the matrix less a root, in long decimals, gives that root's eigenvectors.
"""

from __future__ import annotations

from bisect import bisect_left
from decimal import Decimal, localcontext
from fractions import Fraction
from itertools import accumulate, count, islice, pairwise

import numpy as np

ROOT_BITS = 96
DIGITS = 80


def _is_prime(n: int) -> bool:
    """Miller-Rabin; these bases are proof enough below 3 * 10^9."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        power = pow(base, odd, n)
        if power not in (1, n - 1) and all(
                (power := power * power % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def primes(matrix: np.ndarray) -> list[int]:
    """Primes below 2^31 whose product exceeds twice any coefficient.

    ``matrix`` has no negative eigenvalue, so the coefficients add up to at most
    (1 + trace / size) ^ size.
    """
    size = len(matrix)
    bits = size * (2 + sum(matrix.diagonal().tolist()) // size).bit_length() + 2
    return list(islice(filter(_is_prime, count(2 ** 31 - 1, -2)), bits // 30 + 1))


def polynomial_modulo(matrix: np.ndarray, prime: int) -> list[int]:
    """The coefficients of det(x - matrix) modulo ``prime``, constant first."""
    h = (matrix % prime).astype(np.int64)
    size = len(h)
    for k in range(1, size - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        pivot = k + below[0]
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factors = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, prime) % prime
        h[k + 1:] = (h[k + 1:] - factors[:, None] * h[k]) % prime
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factors % prime).sum(axis=1)) % prime
    # Row k: the polynomial of the leading k x k block.
    rows = np.zeros((size + 1, size + 1), np.int64)
    rows[0, 0] = 1
    chain = np.zeros(size, np.int64)  # products of the entries below the diagonal
    for k in range(1, size + 1):
        if k > 1:
            chain[:k - 1] = chain[:k - 1] * h[k - 1, k - 2] % prime
        chain[k - 1] = 1
        weights = h[:k, k - 1] * chain[:k] % prime
        rows[k, 1:] = rows[k - 1, :-1]
        rows[k] = (rows[k] - (weights[:, None] * rows[:k] % prime).sum(axis=0)) % prime
    return rows[size].tolist()


def combined(residues: dict[int, list[int]]) -> list[int]:
    """The integers of least size with these residues modulo each prime."""
    values, modulus = None, 1
    for prime, found in residues.items():
        found = np.array(found, object)
        values = np.zeros(len(found), object) if values is None else values
        values = values + (found - values) * pow(modulus, -1, prime) % prime * modulus
        modulus *= prime
    return [v - modulus if 2 * v > modulus else v for v in values.tolist()]


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots exceed ``point``; all roots must be real."""
    row, shifted = polynomial[::-1], []
    while row:
        row = list(accumulate(row, lambda total, c: total * point + c))
        shifted.append(row.pop())
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in pairwise(signs))


def root(polynomial: list[int], number: int) -> Fraction:
    """The ``number``-th greatest root, to ROOT_BITS significant bits; it must exceed 0."""
    fraction_bits = 0
    while True:
        scaled = [c << fraction_bits * (len(polynomial) - 1 - i) for i, c in enumerate(polynomial)]
        # The roots add up to minus the second coefficient.
        exponent = bisect_left(range((-scaled[-2]).bit_length()), True,
                               key=lambda bits: roots_above(scaled, 1 << bits) < number)
        low, high = (1 << exponent) // 2, 1 << exponent
        if high.bit_length() <= ROOT_BITS:
            fraction_bits += ROOT_BITS + 1 - high.bit_length()
            continue
        while high - low > 1 << max(0, high.bit_length() - ROOT_BITS - 1):
            middle = (low + high) // 2
            if roots_above(scaled, middle) >= number:
                low = middle
            else:
                high = middle
        return Fraction(high, 1 << fraction_bits)


def null_vectors(matrix: np.ndarray, value: Fraction, wanted: int) -> np.ndarray:
    """``wanted`` orthonormal eigenvectors of the eigenvalue, one per row, in doubles.

    Each starts from fixed random numbers, and two solves leave only its share in the
    null space of ``matrix`` less ``value``.
    """
    size = len(matrix)
    with localcontext(prec=DIGITS):
        scale = Decimal(max(1, *map(abs, matrix.ravel().tolist())))
        left = np.array([[Decimal(v) / scale for v in row] for row in matrix.tolist()], object)
        left[np.diag_indices(size)] -= Decimal(value.numerator) / value.denominator / scale
        order = np.arange(size)
        for k in range(size):
            pivot = k + max(range(size - k), key=lambda i: abs(left[k + i, k]))
            left[[k, pivot]], order[[k, pivot]] = left[[pivot, k]], order[[pivot, k]]
            if not left[k, k]:
                left[k, k] = Decimal(10) ** -DIGITS
            left[k + 1:, k] /= left[k, k]
            left[k + 1:, k + 1:] -= np.outer(left[k + 1:, k], left[k, k + 1:])

        def unit(vector: np.ndarray) -> np.ndarray:
            vector = vector / max(map(abs, vector))
            return vector / (vector @ vector).sqrt()

        found: list[np.ndarray] = []
        start = np.random.default_rng(size)
        for _ in range(wanted):
            vector = np.array([Decimal(int(v)) for v in start.integers(1, 2 ** 31, size)], object)
            for _ in range(2):
                vector = vector[order]
                for k in range(size):
                    vector[k + 1:] -= left[k + 1:, k] * vector[k]
                for k in reversed(range(size)):
                    vector[k] /= left[k, k]
                    vector[:k] -= left[:k, k] * vector[k]
                for other in found:
                    vector = vector - other * (other @ vector)
                vector = unit(vector)
            found.append(vector)
        return np.array(found).astype(float)
