"""Column helpers shared by the operators.

All of them build JVM-side expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

HEX_DIGITS = 13  # 52 bits: the hash value is exactly representable as a double
_HEX_SCALE = float(16 ** HEX_DIGITS)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: str | Column, places: int) -> Column:
    """Round half away from zero: sign(x) * floor(|x| * 10^d + 0.5) / 10^d.

    Spark's ``round`` and Python's ``round`` disagree at halves, so every
    rounded figure in the library goes through this one definition.
    """
    x = col(c)
    scale = float(10 ** places)
    return (F.signum(x) * F.floor(F.abs(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)).cast("double")


# The Unicode White_Space characters: tab to carriage return, space, next line, no-break
# space, ogham space mark, en quad to hair space, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
UNICODE_WHITESPACE = "".join(chr(c) for c in [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680,
                                              *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F,
                                              0x3000])


def ustrip(c: str | Column) -> Column:
    """Strip leading and trailing Unicode white space (tabs, no-break spaces).

    A character-set trim, not a regular expression, so it stays cheap in the
    generated code.
    """
    return F.trim(col(c), F.lit(UNICODE_WHITESPACE))


def hash_uniform(key: str | Column, purpose: str, seed: int = 42) -> Column:
    """A uniform number in [0, 1) from md5 of 'seed:purpose:key'.

    Unlike ``rand(seed)`` it depends only on the key, never on how rows are
    partitioned, so reruns and retried tasks draw the same value.
    """
    text = F.concat(F.lit(f"{seed}:{purpose}:"), col(key).cast("string"))
    digits = F.substring(F.md5(text), 1, HEX_DIGITS)
    return F.conv(digits, 16, 10).cast("long").cast("double") / F.lit(_HEX_SCALE)


def safe_div(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 (ANSI mode raises on division by zero)."""
    return F.try_divide(num, den)


def _reflect_double(cls: str, method: str, *args: Column) -> Column:
    return F.reflect(F.lit(cls), F.lit(method), *args).cast("double")


def normal_sf(z: str | Column) -> Column:
    """Upper tail of the standard normal, P(Z > z) = erfc(z / sqrt 2) / 2.

    Uses the commons-math special functions bundled with Spark; call it on
    aggregated rows only.
    """
    x = col(z).cast("double") / F.lit(math.sqrt(2.0))
    return _reflect_double("org.apache.commons.math3.special.Erf", "erfc", x) / F.lit(2.0)


def chi2_sf(stat: str | Column, dof: str | Column) -> Column:
    """Upper tail of the chi-squared distribution: Q(dof / 2, stat / 2)."""
    a = col(dof).cast("double") / F.lit(2.0)
    x = col(stat).cast("double") / F.lit(2.0)
    return _reflect_double("org.apache.commons.math3.special.Gamma", "regularizedGammaQ", a, x)


def f_sf(f: str | Column, d1: str | Column, d2: str | Column) -> Column:
    """Upper tail of the F distribution: I_{d2/(d2 + d1 f)}(d2 / 2, d1 / 2)."""
    fv, a, b = col(f).cast("double"), col(d1).cast("double"), col(d2).cast("double")
    x = b / (b + a * fv)
    return _reflect_double("org.apache.commons.math3.special.Beta", "regularizedBeta",
                           x, b / F.lit(2.0), a / F.lit(2.0))


def normal_sf_value(z: float) -> float:
    """Driver-side twin of :func:`normal_sf` for model-sized results."""
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def round_half_away_value(x: float | None, places: int) -> float | None:
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return x
    scale = 10.0 ** places
    return math.copysign(math.floor(abs(x) * scale + 0.5) / scale, x) if x != 0 else 0.0


def with_computed_once(df, exprs: dict[str, Column]):
    """Add columns that later expressions reference many times, computed once per row.

    The optimizer may inline a projected expression into every place that uses
    it; for a parser (``from_csv``, ``try_parse_json``) that means parsing the
    same text once per reference.  Passing the values through a generator
    (``inline`` of a one-element array) makes them plain columns that cannot be
    inlined again.
    """
    packed = F.struct(*[e.alias(k) for k, e in exprs.items()])
    return df.select("*", F.inline(F.array(packed)))
