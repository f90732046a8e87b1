"""Synthetic names and contact details. Domains and dialling codes are reserved, so they match no real person."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, initcap, lit, lower, regexp_replace

from loadwright.functions.draws import Draws
from loadwright.jobs.customers.domain import PHONE_EXTENSION_RANGE

SYLLABLE_ALPHABETS = ("bdfgklmnprstvz", "aeiou")


def random_word(sampler: Draws, salt: str, syllables: int = 3) -> Column:
    """Generate a pronounceable lowercase word."""
    return sampler.letters(salt, SYLLABLE_ALPHABETS * syllables)


def random_name(sampler: Draws, salt: str, syllables: int = 3) -> Column:
    return initcap(random_word(sampler, salt, syllables))


def random_email(sampler: Draws, first_name: Column, last_name: Column) -> Column:
    local_part = regexp_replace(
        lower(concat_ws(".", first_name, last_name)), "[^a-z.]", ""
    )
    return concat(
        local_part,
        sampler.digits("mailbox", 6),
        lit("@"),
        random_word(sampler, "domain"),
        lit(".example"),
    )


def phone_number(sampler: Draws) -> Column:
    digit_groups = [
        sampler.digits("area", 3),
        sampler.digits("exchange", 3),
        sampler.digits("line", 4),
    ]
    return concat_ws(
        "x",
        concat_ws("-", lit("+999"), *digit_groups),
        sampler.integer("extension", *PHONE_EXTENSION_RANGE),
    )
