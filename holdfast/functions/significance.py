"""Tail probabilities of test statistics, computed as series expansions in native Spark SQL."""

# P-values below this threshold are reported as 0.
MIN_P_VALUE = 1e-9


def clamp_p_value(p_value: str) -> str:
    return f"CASE WHEN {p_value} < {MIN_P_VALUE} THEN 0D WHEN {p_value} > 1 THEN 1D ELSE {p_value} END"


def kolmogorov_tail(z: str) -> str:
    """Compute the Kolmogorov survival function. For z < 0.15, it equals 1 to double precision."""
    term = f"IF(k % 2 = 1, 2, -2) * exp(-2 * k * k * pow({z}, 2))"
    return f"IF({z} < 0.15, 1D, aggregate(sequence(1, 100), 0D, (total, k) -> total + {term}))"


def normal_two_sided_tail(z: str) -> str:
    """Compute P(|Z| > |z|) using a power series for |z| < 2 and Laplace's continued fraction otherwise."""
    abs_z = f"abs({z})"
    density = f"exp(-pow({z}, 2) / 2) / sqrt(2 * pi())"
    series = f"aggregate(sequence(40, 1), 1D, (rest, k) -> 1 + rest * pow({z}, 2) / (2 * k + 1))"
    continued_fraction = (
        f"aggregate(sequence(200, 1), {abs_z}, (rest, k) -> {abs_z} + k / rest)"
    )
    return f"IF({abs_z} < 2, 1 - 2 * {density} * {abs_z} * {series}, 2 * {density} / {continued_fraction})"


def chi_square_tail(statistic: str, dof: str) -> str:
    """Compute the chi-square survival function, or 1 if there are no degrees of freedom.

    Starts from the tail probability for zero or one degree of freedom and adds one term per two
    additional degrees. Terms are kept in log space because the first ones underflow for large ``dof``.
    """
    is_odd = f"{dof} % 2 = 1"
    initial_state = (
        f"named_struct('tail', IF({is_odd}, {normal_two_sided_tail(f'sqrt({statistic})')}, 0D), "
        f"'term', IF({is_odd}, ln(2 * {statistic} / pi()) / 2, 0D) - {statistic} / 2)"
    )
    next_state = (
        "named_struct('tail', state.tail + exp(state.term), "
        f"'term', state.term + ln({statistic} / reached))"
    )
    dof_sequence = f"filter(sequence({dof} % 2, {dof}, 2), reached -> reached >= 2)"
    tail = f"aggregate({dof_sequence}, {initial_state}, (state, reached) -> {next_state}).tail"
    return f"IF({dof} <= 0 OR {statistic} <= 0, 1D, {tail})"
