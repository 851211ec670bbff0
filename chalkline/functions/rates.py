"""Expressions for percentages, improvement targets and confidence bounds.

A grade can depend on the last published digit, so rounding uses integer or decimal arithmetic,
which represents ties exactly. Division by zero returns null, never an error or NaN.
"""

from decimal import Decimal

from chalkline.functions.expressions import double, null_unless
from chalkline.rules import Rules, ImprovementTargets


def divide_half_up(numerator: str, denominator: str) -> str:
    """Divide two non-negative integers, rounding half up to an integer."""
    divisor = null_unless(f"({denominator}) <> 0", f"2L * ({denominator})")
    return f"((2L * ({numerator}) + ({denominator})) DIV {divisor})"


def to_tenths(value: str) -> str:
    """Convert a value with one decimal place to an integer number of tenths."""
    return f"bigint(rint(({value}) * 10))"


def from_tenths(tenths: str) -> str:
    """Convert an integer number of tenths to the nearest double."""
    return f"(({tenths}) / 10D)"


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Divide two non-negative integers, rounding half up to one decimal place."""
    return from_tenths(divide_half_up(f"10L * ({numerator})", denominator))


def percent(numerator: str, denominator: str) -> str:
    """Compute a percentage from two counts, rounded half up to one decimal place and uncapped."""
    return rounded_ratio(f"100L * ({numerator})", denominator)


def ceil_percent_of(count: str, pct: int) -> str:
    """Return `pct` percent of `count`, rounded up to an integer."""
    return f"((({count}) * {pct} + 99) DIV 100)"


def upper_bound(rate: str, trials: str, rules: Rules) -> str:
    """Return the upper Wilson score bound; null if `trials` < `min_n` or `rate` is not 0-100."""
    return _wilson_bound(rate, trials, rules.confidence_z, rules.min_n)


def lower_bound(rate: str, trials: str, rules: Rules) -> str:
    """Return the lower Wilson score bound; null if `trials` < `min_n` or `rate` is not 0-100."""
    return _wilson_bound(rate, trials, -rules.confidence_z, rules.min_n)


def _wilson_bound(rate: str, trials: str, z: float, min_n: int) -> str:
    successes = f"({trials} * {rate} / 100D)"
    margin = (
        f"{double(z)} * sqrt({successes} * (1 - {rate} / 100D) + {double(z * z / 4)})"
    )
    tenths = f"1000 * ({successes} + {double(z * z / 2)} + {margin}) / ({trials} + {double(z * z)})"
    # Add an epsilon so that exact ties still round up despite floating-point error.
    rounded = from_tenths(f"floor({tenths} + 0.5D + 1e-11D)")
    return null_unless(f"{trials} >= {min_n} AND {rate} BETWEEN 0 AND 100", rounded)


def round_as_decimal(value: str) -> str:
    """Round a double half up to one decimal place via a decimal cast, so 0.15 becomes 0.2."""
    return f"double(round({_to_decimal(value)}, 1))"


def growth_targets(prior: str, targets: ImprovementTargets) -> dict[str, str]:
    """Build `amo_target` and `amo_target_4` (stretch target) for a rate that should increase."""
    baseline = _to_decimal(prior)
    return _build_target_exprs(
        baseline, f"(100 - {baseline})" if targets.basis == "gap" else baseline, targets
    )


def reduction_targets(prior: str, targets: ImprovementTargets) -> dict[str, str]:
    """Build `amo_target` and `amo_target_4` (stretch target) for a rate that should decrease."""
    baseline = _to_decimal(prior)
    return _build_target_exprs(baseline, f"(-{baseline})", targets)


def _build_target_exprs(
    baseline: str, change_basis: str, targets: ImprovementTargets
) -> dict[str, str]:
    target_percents = {
        "amo_target": targets.percent,
        "amo_target_4": targets.stretch_percent,
    }
    return {
        name: f"double(round({baseline} + {change_basis} * {Decimal(str(pct)) / 100:f}, 1))"
        for name, pct in target_percents.items()
    }


def _to_decimal(value: str) -> str:
    return f"try_cast({value} AS DECIMAL(28, 16))"
