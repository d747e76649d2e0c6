"""Weights and keys that the scoring and pricing jobs attach to rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def felony_weight(level: Column) -> Column:
    """1 for a level of exactly ``FELONY``, else 0."""
    return F.when(level == F.lit("FELONY"), F.lit(1.0)).otherwise(F.lit(0.0))


def line_tokens(lines: Column) -> Column:
    """The served lines split at ``-``, trailing empty tokens dropped, untrimmed.

    ``A-C-E`` gives three tokens, ``N-Q-`` two, ``-`` none.
    """
    stripped = F.regexp_replace(lines, "-+$", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, "-"))


def station_weight(lines: Column) -> Column:
    """Number of served lines plus one: ``A-C-E`` weighs 4, ``L`` 2, ``-`` 1."""
    return (F.size(line_tokens(lines)) + 1).cast("double")


def constant_weight() -> Column:
    """Every school weighs 1."""
    return F.lit(1.0)


def block_key(boro_code: Column, block: Column) -> Column:
    """Block identifier ``<boro_code>_<block>``, compared as exact text."""
    return F.concat(boro_code, F.lit("_"), block)
