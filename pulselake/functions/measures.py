"""SQL expressions for unit conversion, derived measures and rounding of published values."""

# The published conversion factor. It is exactly this value, not 1 / 4.184.
KCAL_PER_KJ = 0.239


def kj_to_kcal(kilojoules: str) -> str:
    """Convert kilojoules to kilocalories."""
    return f"(({kilojoules}) * {KCAL_PER_KJ}D)"


def energy_expenditure(resting_kj: str, active_kj: str) -> str:
    """Return resting plus active energy in kilocalories, or null if either is null."""
    return kj_to_kcal(f"{resting_kj} + {active_kj}")


def heart_rate_midpoint(
    max_bpm: str = "heart_rate_max_bpm", min_bpm: str = "heart_rate_min_bpm"
) -> str:
    """Return the midpoint of a period's heart-rate range, or null if either bound is null."""
    return f"(({max_bpm} + {min_bpm}) / 2)"


def round_half_up(value: str, scale: int = 2) -> str:
    """Round a double's shortest decimal representation, with ties away from zero: 1.005 becomes 1.01.

    The result matches Spark's ``round``, which allocates a decimal object per value and would dominate
    curation runtime. Values that are not near a tie take an equivalent arithmetic fast path. Adding
    zero normalizes negative zero.
    """
    scaled = f"({value}) * {10**scale}"
    use_fast_path = f"abs({scaled} - rint({scaled})) < 0.499D AND abs({scaled}) < 1e11"
    return f"if({use_fast_path}, rint({scaled}) / {10**scale} + 0D, round({value}, {scale}))"
