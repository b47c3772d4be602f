"""Keyed permutations of arbitrary integer ranges, and format-preserving encryption of text built on them.

Uses a ten-round Feistel network with SHAKE-256 as the round function. It is modelled on FF1, but is not
a certified implementation of that standard.
"""

import hashlib
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

_ROUNDS = 10
# Longer texts are permuted in blocks, since big-integer arithmetic takes quadratic time.
_BLOCK_SYMBOLS = 256


@dataclass(frozen=True)
class Feistel:
    """A Feistel cipher with a secret ``key``. Each ``tweak`` selects a different permutation; ``inverse`` inverts it."""

    key: bytes = field(repr=False)
    inverse: bool = False

    def number(
        self,
        value: int,
        domain_size: int,
        tweak: str,
        is_valid: Callable[[int], bool] = lambda _: True,
    ) -> int:
        """Permute the integers below ``domain_size`` that satisfy ``is_valid``; ``value`` must be one of them.

        Uses cycle walking: the domain is rounded up to a square, and the network is reapplied until the result is valid.
        """
        modulus = math.isqrt(domain_size - 1) + 1
        num_bytes = modulus.bit_length() // 8 + 1
        keyed_hash = hashlib.shake_256(
            hashlib.sha256(self.key).digest() + f"{tweak}\0{domain_size:x}\0".encode()
        )

        def round_function(round_index: int, half: int) -> int:
            state = keyed_hash.copy()
            state.update(bytes([round_index]) + half.to_bytes(num_bytes, "big"))
            return int.from_bytes(state.digest(num_bytes + 8), "big")

        while True:
            left, right = divmod(value, modulus)
            for round_index in range(_ROUNDS):
                if self.inverse:
                    left, right = (
                        right - round_function(_ROUNDS - 1 - round_index, left)
                    ) % modulus, left
                else:
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            value = left * modulus + right
            if value < domain_size and is_valid(value):
                return value

    def digits(
        self, digits: Sequence[int], radixes: Sequence[int], tweak: str
    ) -> list[int]:
        """Permute a mixed-radix number, given as digits that are each less than their radix."""
        value = 0
        for digit, radix in zip(reversed(digits), reversed(radixes)):
            value = value * radix + digit
        value = self.number(value, math.prod(radixes), tweak)
        permuted = []
        for radix in radixes:
            value, digit = divmod(value, radix)
            permuted.append(digit)
        return permuted

    def text(
        self,
        text: str,
        alphabets: Sequence[str],
        tweak: str,
        is_valid: Callable[[str], object] = bool,
    ) -> str:
        """Map ``text`` to a string of the same format that satisfies ``is_valid``. The input must satisfy it too.

        Each character maps to one from the same alphabet. Characters outside all alphabets are left unchanged.
        """
        symbols = list(text)
        slots = [
            (index, alphabet)
            for index, symbol in enumerate(text)
            for alphabet in alphabets
            if symbol in alphabet
        ]
        while slots:
            for start in range(0, len(slots), _BLOCK_SYMBOLS):
                block = slots[start : start + _BLOCK_SYMBOLS]
                digits = [alphabet.index(symbols[index]) for index, alphabet in block]
                digits = self.digits(
                    digits, [len(alphabet) for _, alphabet in block], f"{tweak}/{start}"
                )
                for (index, alphabet), digit in zip(block, digits):
                    symbols[index] = alphabet[digit]
            if is_valid("".join(symbols)):
                break
        return "".join(symbols)
