"""Seeded random values that are deterministic per row, regardless of partitioning or task retries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    lower,
    lpad,
    regexp_replace,
    shiftrightunsigned,
    xxhash64,
)

from loadwright.functions.sql_text import identifier, literal

_MANTISSA_STEPS = 2**52


@dataclass(frozen=True)
class Draws:
    """Uniform sampler that hashes the key columns in `row`. Each `salt` gives an independent sample."""

    seed: str
    row: tuple[str, ...] = ("id",)

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Sample an integer between `low` and `high`, inclusive."""
        return expr(self._integer(salt, low, high))

    def fraction(self, salt: str) -> Column:
        """Sample a double between 0 and 1, exclusive."""
        return expr(
            f"({self._integer(salt, 0, _MANTISSA_STEPS - 1)} + 0.5D) / {_MANTISSA_STEPS}"
        )

    def amount(self, salt: str, low: int, high: int) -> Column:
        """Sample a monetary amount between `low` and `high`, with two decimal places."""
        return expr(
            f"cast({self._integer(salt, low * 100, high * 100)} * 0.01 AS decimal(12, 2))"
        )

    def digits(self, salt: str, length: int) -> Column:
        """Generate a zero-padded string of `length` digits."""
        return expr(
            f"lpad(string({self._integer(salt, 0, 10**length - 1)}), {length}, '0')"
        )

    def choice(self, salt: str, options: Sequence[str]) -> Column:
        index = self._integer(salt, 0, len(options) - 1)
        return expr(f"array({', '.join(map(literal, options))})[int({index})]")

    def letters(self, salt: str, alphabets: Sequence[str]) -> Column:
        """Generate a string by sampling one character from each of `alphabets`, in order."""
        char_exprs = [
            f"substr({literal(alphabet)}, int({self._integer(f'{salt} {n}', 1, len(alphabet))}), 1)"
            for n, alphabet in enumerate(alphabets)
        ]
        return expr(" || ".join(char_exprs))

    def day_within(self, salt: str, months: int, as_of: date) -> Column:
        """Sample a date from the `months` months up to and including `as_of`."""
        end_date = f"DATE '{as_of.isoformat()}'"
        num_days = f"datediff({end_date}, add_months({end_date}, {-months}))"
        return expr(f"date_sub({end_date}, int(pmod({self._hash(salt)}, {num_days})))")

    def uuid(self, salt: str, key: Column | None = None) -> Column:
        """Generate a version 4 UUID from `key` (default: the row key). The same key and salt give the same UUID."""
        key_columns = [key] if key is not None else self.row
        high, low = (
            xxhash64(lit(f"{self.seed}/{salt}/{half}"), *key_columns)
            for half in ("high", "low")
        )
        high_with_version = high.bitwiseAND(~0xF000).bitwiseOR(0x4000)
        low_with_variant = shiftrightunsigned(low, 2).bitwiseOR(-(2**63))
        hex_digits = lower(
            concat(lpad(F.hex(high_with_version), 16, "0"), F.hex(low_with_variant))
        )
        return regexp_replace(hex_digits, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")

    def _hash(self, salt: str) -> str:
        return f"xxhash64({literal(f'{self.seed}/{salt}')}, {', '.join(map(identifier, self.row))})"

    def _integer(self, salt: str, low: int, high: int) -> str:
        return f"({low} + pmod({self._hash(salt)}, {high - low + 1}))"
