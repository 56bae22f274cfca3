"""Log-gamma, digamma and trigamma: on the driver for single parameters, as SQL text for columns.

Both shift the argument up by the recurrence of the gamma function and end with the
Stirling series.
"""

from __future__ import annotations

import math

SHIFT = 8


def lgamma(x: float) -> float:
    return math.lgamma(x)


def digamma(x: float) -> float:
    """psi(x) for x > 0: recurrence up to x >= 10, then the asymptotic series."""
    if x <= 0:
        raise ValueError("digamma needs x > 0")
    result = 0.0
    while x < 10.0:
        result -= 1.0 / x
        x += 1.0
    f = 1.0 / (x * x)
    series = f * (1 / 12 - f * (1 / 120 - f * (1 / 252 - f * (1 / 240 - f * (1 / 132)))))
    return result + math.log(x) - 0.5 / x - series


def trigamma(x: float) -> float:
    """psi'(x) for x > 0: recurrence up to x >= 10, then the asymptotic series."""
    if x <= 0:
        raise ValueError("trigamma needs x > 0")
    result = 0.0
    while x < 10.0:
        result += 1.0 / (x * x)
        x += 1.0
    f = 1.0 / (x * x)
    series = (1 / x + f / 2 + f / x * (1 / 6 - f * (1 / 30 - f * (1 / 42 - f * (1 / 30)))))
    return result + series


def number_sql(v: float) -> str:
    """A double literal for SQL text that keeps every bit of ``v``."""
    return f"CAST('{float(v)!r}' AS DOUBLE)"


def _series(inverse_square: str, coefficients: list[float]) -> str:
    """c0 + c1 u + c2 u^2 + ... in Horner form."""
    text = number_sql(coefficients[-1])
    for c in reversed(coefficients[:-1]):
        text = f"({number_sql(c)} + {inverse_square} * {text})"
    return text


def _shifted(z: str) -> tuple[str, str, list[str]]:
    """The shifted argument, its inverse square, and the arguments passed over."""
    w = f"({z} + {SHIFT}.0D)"
    return w, f"(1.0D / ({w} * {w}))", [f"({z} + {k}.0D)" for k in range(SHIFT)]


def lgamma_sql(z: str) -> str:
    """SQL text of log-gamma of a positive double expression."""
    w, u, passed = _shifted(z)
    series = _series(u, [1 / 12, -1 / 360, 1 / 1260, -1 / 1680, 1 / 1188, -691 / 360360, 1 / 156])
    return f"(({w} - 0.5D) * ln({w}) - {w} + {number_sql(0.5 * math.log(2 * math.pi))} + {series} / {w} - ln({' * '.join(passed)}))"


def digamma_sql(z: str) -> str:
    """SQL text of the first derivative of log-gamma."""
    w, u, passed = _shifted(z)
    series = _series(u, [1 / 12, -1 / 120, 1 / 252, -1 / 240, 1 / 132, -691 / 32760])
    return f"(ln({w}) - 0.5D / {w} - {u} * {series} - ({' + '.join(f'1.0D / {x}' for x in passed)}))"


def trigamma_sql(z: str) -> str:
    """SQL text of the second derivative of log-gamma."""
    w, u, passed = _shifted(z)
    series = _series(u, [1 / 6, -1 / 30, 1 / 42, -1 / 30, 5 / 66])
    return f"(1.0D / {w} + 0.5D * {u} + {u} / {w} * {series} + {' + '.join(f'1.0D / ({x} * {x})' for x in passed)})"
