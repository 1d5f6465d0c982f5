"""Keyed permutations of ``range(size)``, for any size."""

import hashlib
import math

_ROUNDS = 10


def rotate(secret: bytes, domain: str, value: int, size: int, steps: int = 1) -> int:
    """Advance ``value`` by ``steps`` along a keyed cyclic permutation of ``range(size)``.

    For ``size > 1``, a single cycle has no fixed points, so no value maps to itself; ``-steps`` inverts the mapping.
    The cycle order is defined by a Feistel network over a square domain that covers the range, with cycle walking
    to keep results in range (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002). Each combination
    of ``domain`` and ``size`` has its own cycle.
    """
    modulus = math.isqrt(size - 1) + 1
    byte_width = modulus.bit_length() // 8 + 1
    keyed_hash = hashlib.shake_256(
        b"%d:%b%b:%x:" % (len(secret), secret, domain.encode(), size)
    )

    def round_function(round_index: int, half: int) -> int:
        state = keyed_hash.copy()
        state.update(bytes([round_index]) + half.to_bytes(byte_width))
        return int.from_bytes(state.digest(byte_width + 8))

    def encrypt(number: int) -> int:
        left, right = divmod(number, modulus)
        for round_index in range(_ROUNDS):
            left, right = right, (left + round_function(round_index, right)) % modulus
        return left * modulus + right

    def decrypt(number: int) -> int:
        left, right = divmod(number, modulus)
        for round_index in reversed(range(_ROUNDS)):
            left, right = (right - round_function(round_index, left)) % modulus, left
        return left * modulus + right

    def cycle_walk(permute, number: int) -> int:
        while (number := permute(number)) >= size:
            pass
        return number

    return cycle_walk(decrypt, (cycle_walk(encrypt, value) + steps) % size)
