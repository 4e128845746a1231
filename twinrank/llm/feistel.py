"""A keyed permutation of any range of integers."""

import hashlib
import hmac
import math
from collections.abc import Sequence
from dataclasses import dataclass

_ROUNDS = 10


@dataclass(frozen=True, repr=False)
class Permutation:
    """A permutation of ``range(size)`` under a secret key, with no fixed points.

    The range is ordered by a Feistel network over two digits of base ``ceil(sqrt(size))``, with
    cycle walking for out-of-range values (Black and Rogaway, 2002). A value maps to the one
    ``step`` positions later in that order, so a ``step`` of -1 inverts the default.
    """

    key: bytes
    step: int = 1

    def of_number(self, value: int, size: int, tweak: str) -> int:
        """Permute ``value``. Each combination of tweak and size selects a separate permutation."""
        round_key = hmac.digest(self.key, f"{tweak}:{size:x}".encode(), "sha256")
        position = _cycle_walk(value, size, round_key, forward=True)
        return _cycle_walk(
            (position + self.step) % size, size, round_key, forward=False
        )

    def of_symbols[T](
        self, symbols: Sequence[T], alphabets: Sequence[Sequence[T]], tweak: str
    ) -> list[T]:
        """Permute ``symbols`` as a mixed-radix number, preserving each position's alphabet."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.of_number(value, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            value, digit = divmod(value, len(alphabet))
            permuted.append(alphabet[digit])
        return permuted[::-1]


def _cycle_walk(value: int, size: int, round_key: bytes, forward: bool) -> int:
    base = math.isqrt(size - 1) + 1
    n_bytes = base.bit_length() // 8 + 1

    def round_function(round_number: int, half: int) -> int:
        message = round_key + bytes([round_number]) + half.to_bytes(n_bytes)
        return int.from_bytes(hashlib.shake_256(message).digest(n_bytes + 8))

    while True:
        left, right = divmod(value, base)
        if forward:
            for round_number in range(_ROUNDS):
                left, right = right, (left + round_function(round_number, right)) % base
        else:
            for round_number in reversed(range(_ROUNDS)):
                left, right = (right - round_function(round_number, left)) % base, left
        value = left * base + right
        if value < size:
            return value
