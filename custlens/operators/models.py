"""BG/NBD purchase model and Gamma-Gamma spend model, fitted and scored on Spark.

Formulas (Fader, Hardie and Lee 2005; Fader and Hardie 2013), with ``x`` the
frequency, ``t`` the recency in weeks, ``T`` the age in weeks and ``m`` the
average order value:

* BG/NBD log-likelihood of one row::

      lg(r+x) - lg(r) + r ln(alpha) + lg(a+b) + lg(b+x) - lg(b) - lg(a+b+x)
      + ln((alpha+T)^-(r+x) + [x>0] a/(b+x-1) (alpha+t)^-(r+x))

* Gamma-Gamma log-likelihood of one row::

      lg(px+q) - lg(px) - lg(q) + q ln(v) + (px-1) ln(m) + px ln(x) - (px+q) ln(xm+v)

The log-gamma terms are column expressions (``functions.special``). They depend only on
the parameters and the order count ``x``, so the fits sum them over a table of distinct
counts and everything else over the distinct model rows. Both sums come from one Spark
job per Newton iteration, which returns the objective, its gradient and its exact Hessian:
the driver only ever holds a handful of numbers, however many distinct counts there are.

Scoring is plain column arithmetic. The expected number of purchases uses the
Euler form of the Gauss hypergeometric function, summed as a series with
Spark's ``aggregate`` higher-order function.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.special import digamma, digamma_sql, lgamma, lgamma_sql, trigamma, trigamma_sql
from ..functions.special import number_sql as _num
from .lifetime import AGE_W, FREQUENCY, MONETARY_AVG, RECENCY_W

BGNBD_PENALTY = 0.001
GAMMA_GAMMA_PENALTY = 0.01
WEEKS_PER_MONTH = 4.345
MONTHLY_DISCOUNT = 0.01
_DOUBLE_FREQUENCY = f"CAST({FREQUENCY} AS DOUBLE)"
SHORT_MONTH_WEEKS = 4  # the 3- and 6-month purchase forecasts count 4 weeks a month


class ModelFitError(RuntimeError):
    """A model fit did not converge."""


@dataclass(frozen=True)
class BetaGeoParams:
    r: float
    alpha: float
    a: float
    b: float


@dataclass(frozen=True)
class GammaGammaParams:
    p: float
    q: float
    v: float


@dataclass(frozen=True)
class FitResult:
    params: object
    n: int
    objective: float
    iterations: int
    gradient_norm: float


# ---------------------------------------------------------------- BG/NBD terms

def _bgnbd_row_parts(r: float, alpha: float, a: float, b: float,
                     x: Column, t: Column, big_t: Column) -> dict:
    """Per-row log-sum-exp term of the BG/NBD likelihood and its pieces."""
    rx = F.lit(r) + x
    lat = F.log(F.lit(alpha) + big_t)
    lax = F.log(F.lit(alpha) + t)
    bx1 = F.lit(b) + x - F.lit(1.0)
    term_a = -rx * lat
    term_b = F.lit(math.log(a)) - F.log(bx1) - rx * lax
    top = F.greatest(term_a, term_b)
    lse = top + F.log(F.exp(term_a - top) + F.exp(term_b - top))
    has_repeat = x > 0
    value = F.when(has_repeat, lse).otherwise(term_a)
    w = F.when(has_repeat, F.exp(term_b - lse)).otherwise(F.lit(0.0))
    return {"value": value, "w": w, "rx": rx, "lat": lat, "lax": lax, "bx1": bx1}


def bgnbd_row_term(params: BetaGeoParams, x: Column, t: Column, big_t: Column) -> Column:
    """The part of one row's BG/NBD log-likelihood that needs no log-gamma."""
    return _bgnbd_row_parts(params.r, params.alpha, params.a, params.b, x, t, big_t)["value"]


def bgnbd_gamma_part(params: BetaGeoParams, x: str) -> Column:
    """The log-gamma part of one row's BG/NBD log-likelihood; ``x`` is SQL of the frequency as a double."""
    r, a, b = params.r, params.a, params.b
    constant = lgamma(a + b) - lgamma(r) - lgamma(b) + r * math.log(params.alpha)
    return F.expr(f"{lgamma_sql(f'({_num(r)} + {x})')} + {lgamma_sql(f'({_num(b)} + {x})')} "
                  f"- {lgamma_sql(f'({_num(a + b)} + {x})')} + {_num(constant)}")


def _sums(**aggregates: DataFrame) -> list[dict[str, float]]:
    """The columns of several one-row aggregates, read in a single job."""
    rows = [df.select(F.lit(i).alias("i"), F.array(*[F.col(c).cast(T.DoubleType()) for c in df.columns]).alias("v"))
            for i, df in enumerate(aggregates.values())]
    found = dict(reduce(DataFrame.union, rows).collect())
    return [dict(zip(df.columns, found[i])) for i, df in enumerate(aggregates.values())]


def _loglik_frame(df: DataFrame, row_ll: Column) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast(T.LongType()).alias("n"),
                  F.sum(row_ll).alias("ll_sum")).select(
        "n", "ll_sum", (F.col("ll_sum") / F.col("n")).alias("ll_mean"))


def bgnbd_loglik(features: DataFrame, params: BetaGeoParams) -> DataFrame:
    """One row: number of rows, summed and mean BG/NBD log-likelihood."""
    x = F.col(FREQUENCY).cast(T.DoubleType())
    row_ll = bgnbd_gamma_part(params, _DOUBLE_FREQUENCY) + bgnbd_row_term(params, x, F.col(RECENCY_W), F.col(AGE_W))
    return _loglik_frame(features, row_ll)


def _bgnbd_sums(compressed: DataFrame, p: np.ndarray) -> DataFrame:
    """One aggregate: weighted sums of the row term, its gradient and Hessian.

    The per-row pieces are computed in successive projections so that every
    logarithm and exponential is evaluated once per row; the expressions are
    written as SQL text so that building them costs a few calls per iteration.
    """
    r, alpha, a, b = (float(v) for v in p)
    stage = compressed.selectExpr(
        "x", "c", f"{_num(r)} + x AS rx",
        f"ln({_num(alpha)} + age) AS lat", f"ln({_num(alpha)} + tx) AS lax",
        f"1.0D / ({_num(alpha)} + age) AS iat", f"1.0D / ({_num(alpha)} + tx) AS iax",
        f"{_num(b)} + x - 1.0D AS bx1")
    stage = stage.selectExpr("*", "-rx * lat AS ta", f"{_num(math.log(a))} - ln(bx1) - rx * lax AS tb")
    stage = stage.selectExpr(
        "*", "CASE WHEN x > 0 THEN greatest(ta, tb) + ln(exp(ta - greatest(ta, tb)) "
             "+ exp(tb - greatest(ta, tb))) ELSE ta END AS value")
    stage = stage.selectExpr("*", "CASE WHEN x > 0 THEN exp(tb - value) ELSE 0.0D END AS w")
    da = ["-lat", "-rx * iat", "0.0D", "0.0D"]
    db = ["-lax", "-rx * iax", _num(1.0 / a), "-1.0D / bx1"]
    stage = stage.selectExpr(
        "c", "value", "w", "w * (1.0D - w) AS cov", "rx", "iat", "iax", "bx1",
        *[f"(1.0D - w) * ({da[i]}) + w * ({db[i]}) AS gr{i}" for i in range(4)],
        *[f"({db[i]}) - ({da[i]}) AS d{i}" for i in range(4)])
    # Second derivatives of the two exponents (only non-zero entries).
    ha = {(0, 1): "-iat", (1, 1): "rx * iat * iat"}
    hb = {(0, 1): "-iax", (1, 1): "rx * iax * iax", (2, 2): _num(-1.0 / (a * a)),
          (3, 3): "1.0D / (bx1 * bx1)"}
    exprs = ["sum(c) AS n", "sum(c * value) AS f"]
    exprs += [f"sum(c * gr{i}) AS g{i}" for i in range(4)]
    for i in range(4):
        for j in range(i, 4):
            h = f"cov * d{i} * d{j}"
            if (i, j) in ha:
                h += f" + (1.0D - w) * ({ha[(i, j)]})"
            if (i, j) in hb:
                h += f" + w * ({hb[(i, j)]})"
            exprs.append(f"sum(c * ({h})) AS h{i}{j}")
    return stage.selectExpr(*exprs)


def _bgnbd_gamma_sums(counts: DataFrame, p: np.ndarray) -> DataFrame:
    """One aggregate: the log-gamma terms that depend on ``x``, with their derivatives."""
    r, _, a, b = (float(v) for v in p)
    stage = counts.selectExpr("c", f"{_num(r)} + x AS rx", f"{_num(b)} + x AS bx", f"{_num(a + b)} + x AS abx")
    return stage.selectExpr(
        f"sum(c * ({lgamma_sql('rx')} + {lgamma_sql('bx')} - {lgamma_sql('abx')})) AS f",
        *[f"sum(c * {digamma_sql(z)}) AS psi_{z}" for z in ("rx", "bx", "abx")],
        *[f"sum(c * {trigamma_sql(z)}) AS tri_{z}" for z in ("rx", "bx", "abx")])


def _bgnbd_objective(rows: dict[str, float], gam: dict[str, float], p: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-likelihood of all rows with its gradient and Hessian, from the two aggregates."""
    r, alpha, a, b = (float(v) for v in p)
    n = rows["n"]
    g = np.array([rows[f"g{i}"] for i in range(4)])
    h = np.array([[rows[f"h{min(i, j)}{max(i, j)}"] for j in range(4)] for i in range(4)])
    f = rows["f"] + gam["f"] + n * (lgamma(a + b) - lgamma(r) - lgamma(b) + r * math.log(alpha))
    g += [gam["psi_rx"] + n * (math.log(alpha) - digamma(r)), n * r / alpha, n * digamma(a + b) - gam["psi_abx"],
          n * (digamma(a + b) - digamma(b)) + gam["psi_bx"] - gam["psi_abx"]]
    both = n * trigamma(a + b) - gam["tri_abx"]
    h += [[gam["tri_rx"] - n * trigamma(r), n / alpha, 0, 0], [n / alpha, -n * r / alpha ** 2, 0, 0],
          [0, 0, both, both], [0, 0, both, both + gam["tri_bx"] - n * trigamma(b)]]
    return f, g, h


# ---------------------------------------------------------------- optimiser

def _newton_minimise(evaluate, theta0: np.ndarray, tol: float, max_iter: int, name: str,
                     step_tol: float = 1e-7):
    """Damped Newton on log-parameters; ``evaluate(theta) -> (F, grad, hess)`` in theta.

    Each evaluation is one Spark aggregate. Steps are Levenberg-damped until the
    Hessian is positive definite and halved until the objective decreases.

    Converged means either the largest gradient entry is below ``tol``, or the
    Hessian is positive definite without damping and the full Newton step, the
    local estimate of the distance to the optimum, is below ``step_tol`` in every
    log-parameter (a relative error of ``step_tol`` in every parameter). The
    second test matters near the optimum of large sums: there the decrease a
    gradient of ``tol`` promises is far below the rounding of the objective, so
    no line search can reach it, while the Newton step still measures how close
    the parameters are. Damped or halved steps never count as convergence.
    """
    theta = np.array(theta0, dtype=float)
    f, g, h = evaluate(theta)
    for it in range(1, max_iter + 1):
        gnorm = float(np.max(np.abs(g)))
        if gnorm < tol:
            return theta, f, it - 1, gnorm
        mu = 0.0
        eye = np.eye(len(theta))
        while True:
            try:
                np.linalg.cholesky(h + mu * eye)
                break
            except np.linalg.LinAlgError:
                mu = max(2 * mu, 1e-6 * max(1.0, float(np.max(np.abs(np.diag(h))))))
        step = -np.linalg.solve(h + mu * eye, g)
        largest = float(np.max(np.abs(step)))
        if mu == 0.0 and largest < step_tol:
            return theta + step, f, it, gnorm
        if largest > 3.0:
            step *= 3.0 / largest
        scale, accepted = 1.0, False
        for _ in range(40):
            cand = theta + scale * step
            fc, gc, hc = evaluate(cand)
            rounding = 1e-13 * abs(f)  # a decrease below this cannot be told from none
            if np.isfinite(fc) and fc <= f + 1e-4 * scale * float(g @ step) + rounding:
                theta, f, g, h = cand, fc, gc, hc
                accepted = True
                break
            scale *= 0.5
        if not accepted:
            raise ModelFitError(f"{name} fit stalled: no descent step (gradient {gnorm:.3g})")
    gnorm = float(np.max(np.abs(g)))
    if gnorm < tol:
        return theta, f, max_iter, gnorm
    raise ModelFitError(f"{name} fit did not converge in {max_iter} iterations "
                        f"(gradient {gnorm:.3g})")


def _to_theta(f_p, g_p, h_p, p):
    """Objective, gradient and Hessian in log-parameters from those in parameters."""
    g = p * g_p
    h = np.outer(p, p) * h_p + np.diag(g)
    return f_p, g, h


# ---------------------------------------------------------------- BG/NBD fit

def compress_features(features: DataFrame, scale: float) -> DataFrame:
    """Distinct (x, t / scale, T / scale) with multiplicity: far fewer rows to iterate on."""
    return (features.groupBy(FREQUENCY, RECENCY_W, AGE_W).agg(F.count(F.lit(1)).alias("c"))
            .select(F.col(FREQUENCY).cast(T.DoubleType()).alias("x"),
                    (F.col(RECENCY_W) / F.lit(scale)).alias("tx"),
                    (F.col(AGE_W) / F.lit(scale)).alias("age"),
                    F.col("c").cast(T.DoubleType()).alias("c")))


def fit_bgnbd(features: DataFrame, penalizer: float = BGNBD_PENALTY,
              initial: BetaGeoParams | None = None, tol: float = 1e-8,
              max_iter: int = 200) -> FitResult:
    """Penalised maximum likelihood of the BG/NBD parameters.

    Minimises ``-mean(ll) + penalizer (r^2 + alpha'^2 + a^2 + b^2)`` with ``t``
    and ``T`` divided by the largest ``T``; the returned ``alpha`` is ``alpha'``
    times that scale. Raises ``ModelFitError`` if the fit does not converge.
    """
    stats = features.agg(F.count(F.lit(1)).alias("n"), F.max(AGE_W).alias("s"),
                         F.min(RECENCY_W).alias("tmin"),
                         F.count_if(F.col(RECENCY_W) > F.col(AGE_W)).alias("bad"),
                         F.count_if(F.col(FREQUENCY).isNull()).alias("missing")).first()
    n = int(stats["n"])
    if n == 0:
        raise ValueError("no rows to fit")
    if stats["missing"]:
        raise ValueError("frequency is null")
    if stats["tmin"] < 0 or stats["bad"]:
        raise ValueError("recency must lie between 0 and the customer age")
    scale = float(stats["s"])
    if scale <= 0:
        raise ValueError("customer ages must be positive")
    compressed = compress_features(features, scale).persist(StorageLevel.MEMORY_AND_DISK)
    counts = compressed.groupBy("x").agg(F.sum("c").alias("c")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        p_init = np.ones(4) if initial is None else np.array(
            [initial.r, initial.alpha / scale, initial.a, initial.b])

        def evaluate(theta):
            p = np.exp(theta)
            ll, g, h = _bgnbd_objective(*_sums(rows=_bgnbd_sums(compressed, p), counts=_bgnbd_gamma_sums(counts, p)), p)
            f = -ll / n + penalizer * float(p @ p)
            g = -g / n + 2 * penalizer * p
            h = -h / n + 2 * penalizer * np.eye(4)
            return _to_theta(f, g, h, p)

        theta, f, iters, gnorm = _newton_minimise(evaluate, np.log(p_init), tol, max_iter, "BG/NBD")
    finally:
        counts.unpersist()
        compressed.unpersist()
    r, alpha_s, a, b = np.exp(theta)
    params = BetaGeoParams(float(r), float(alpha_s * scale), float(a), float(b))
    return FitResult(params, n, float(f), iters, gnorm)


# ---------------------------------------------------------------- Gamma-Gamma

def gamma_gamma_gamma_part(params: GammaGammaParams, x: str) -> Column:
    """The part of one row's Gamma-Gamma log-likelihood that depends on ``x`` alone, as SQL of a double."""
    p, q = params.p, params.q
    px = f"({_num(p)} * {x})"
    return F.expr(f"{lgamma_sql(f'({px} + {_num(q)})')} - {lgamma_sql(px)} + {px} * ln({x}) "
                  f"+ {_num(q * math.log(params.v) - lgamma(q))}")


def gamma_gamma_row_term(params: GammaGammaParams, x: Column, m: Column) -> Column:
    """The part of one row's Gamma-Gamma log-likelihood that needs no log-gamma."""
    p, q, v = params.p, params.q, params.v
    return ((F.lit(p) * x - F.lit(1.0)) * F.log(m)
            - (F.lit(p) * x + F.lit(q)) * F.log(x * m + F.lit(v)))


def gamma_gamma_loglik(features: DataFrame, params: GammaGammaParams) -> DataFrame:
    """One row: number of rows, summed and mean Gamma-Gamma log-likelihood."""
    x = F.col(FREQUENCY).cast(T.DoubleType())
    row_ll = gamma_gamma_gamma_part(params, _DOUBLE_FREQUENCY) + gamma_gamma_row_term(params, x, F.col(MONETARY_AVG))
    return _loglik_frame(features, row_ll)


def _gamma_gamma_gamma_sums(counts: DataFrame, p: float, q: float) -> DataFrame:
    """One aggregate: lg(px+q) - lg(px) over all rows, with its derivatives in ``p`` and ``q``."""
    stage = counts.selectExpr("c", "x", f"{_num(p)} * x AS px", f"{_num(p)} * x + {_num(q)} AS pxq")
    stage = stage.selectExpr("c", "x", f"{lgamma_sql('pxq')} - {lgamma_sql('px')} AS f", f"{digamma_sql('px')} AS psi", f"{trigamma_sql('px')} AS tri",
                             f"{digamma_sql('pxq')} AS psi_q", f"{trigamma_sql('pxq')} AS tri_q")
    return stage.selectExpr("sum(c * f) AS f", "sum(c * x * (psi_q - psi)) AS gp", "sum(c * psi_q) AS gq",
                            "sum(c * x * x * (tri_q - tri)) AS hpp", "sum(c * x * tri_q) AS hpq", "sum(c * tri_q) AS hqq")


def fit_gamma_gamma(features: DataFrame, penalizer: float = GAMMA_GAMMA_PENALTY,
                    initial: GammaGammaParams | None = None, tol: float = 1e-8,
                    max_iter: int = 200) -> FitResult:
    """Penalised maximum likelihood of the Gamma-Gamma parameters, spend unscaled.

    Minimises ``-mean(ll) + penalizer (p^2 + q^2 + v^2)``. The parameter-free
    sums are taken once; each iteration then needs six sums that depend on ``v``.
    """
    x = F.col(FREQUENCY).cast(T.DoubleType())
    m = F.col(MONETARY_AVG)
    data = features.select(x.alias("x"), m.alias("m")).persist(StorageLevel.MEMORY_AND_DISK)
    counts = data.groupBy("x").agg(F.count(F.lit(1)).cast(T.DoubleType()).alias("c")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        base = data.agg(F.count(F.lit(1)).alias("n"),
                        F.sum(F.col("x") * F.log("m")).alias("xlnm"),
                        F.sum(F.log("m")).alias("lnm"),
                        F.sum(F.col("x") * F.log("x")).alias("xlnx"),
                        F.count_if(F.coalesce((F.col("x") <= 0) | (F.col("m") <= 0), F.lit(True))).alias("bad")).first()
        n = int(base["n"])
        if n == 0:
            raise ValueError("no rows to fit")
        if base["bad"]:
            raise ValueError("Gamma-Gamma needs frequency > 0 and monetary > 0")
        s_xlnm, s_lnm, s_xlnx = float(base["xlnm"]), float(base["lnm"]), float(base["xlnx"])

        def evaluate(theta):
            p, q, v = (float(e) for e in np.exp(theta))
            rows = data.selectExpr("x", f"x * m + {_num(v)} AS den").selectExpr(
                "sum(x * ln(den)) AS u1", "sum(ln(den)) AS u0", "sum(x / den) AS v1",
                "sum(1.0D / den) AS v0", "sum(x / (den * den)) AS w1",
                "sum(1.0D / (den * den)) AS w0")
            row, gam = _sums(rows=rows, counts=_gamma_gamma_gamma_sums(counts, p, q))
            u1, u0, v1, v0, w1, w0 = (row[k] for k in ("u1", "u0", "v1", "v0", "w1", "w0"))
            ll = -n * lgamma(q) + n * q * math.log(v) + p * s_xlnm - s_lnm + p * s_xlnx - p * u1 - q * u0
            g = np.array([s_xlnm + s_xlnx - u1, -n * digamma(q) + n * math.log(v) - u0,
                          n * q / v - p * v1 - q * v0])
            h = np.zeros((3, 3))
            h[1, 1] = -n * trigamma(q)
            h[0, 2] = h[2, 0] = -v1
            h[1, 2] = h[2, 1] = n / v - v0
            h[2, 2] = -n * q / v ** 2 + p * w1 + q * w0
            ll += gam["f"]
            g[:2] += gam["gp"], gam["gq"]
            h[0, 0] += gam["hpp"]
            h[0, 1] += gam["hpq"]
            h[1, 1] += gam["hqq"]
            h[1, 0] = h[0, 1]
            pv = np.array([p, q, v])
            f = -ll / n + penalizer * float(pv @ pv)
            gp = -g / n + 2 * penalizer * pv
            hp = -h / n + 2 * penalizer * np.eye(3)
            return _to_theta(f, gp, hp, pv)

        p0 = np.ones(3) if initial is None else np.array([initial.p, initial.q, initial.v])
        theta, f, iters, gnorm = _newton_minimise(evaluate, np.log(p0), tol, max_iter, "Gamma-Gamma")
    finally:
        counts.unpersist()
        data.unpersist()
    p, q, v = (float(e) for e in np.exp(theta))
    return FitResult(GammaGammaParams(p, q, v), n, float(f), iters, gnorm)


# ---------------------------------------------------------------- scoring

def series_terms(params: BetaGeoParams, t_max: float, x_min: float = 0.0,
                 eps: float = 1e-17, limit: int = 100_000) -> int:
    """Terms of the hypergeometric series that bound the truncation error by ``eps``.

    Term magnitudes fall with ``c = a + b + x - 1`` and rise with
    ``z = t / (alpha + T + t) <= t / (alpha + t)``, so the worst case over all
    rows is the smallest order count and ``T = 0``. The series is run on the
    driver for that case until the geometric bound on the remaining tail is
    below ``eps`` times the sum.
    """
    z = t_max / (params.alpha + t_max)
    if z <= 0:
        return 1
    # Y multiplies 1 - H by 1 / (a - 1): H needs that much more accuracy near a = 1.
    eps = eps * min(1.0, max(abs(params.a - 1.0), 1e-7))
    a_, b_ = params.a + params.b - 1.0 - params.r, params.a - 1.0
    if b_ == 0.0:
        b_ = 1e-6
    c = params.a + params.b - 1.0 + x_min
    if c <= 0:
        c = params.a + params.b
    u, total = 1.0, 1.0
    for j in range(1, limit):
        ratio = abs((a_ + j - 1) * (b_ + j - 1) * z / ((c + j - 1) * j))
        u *= ratio
        total += u
        nxt = abs((a_ + j) * (b_ + j) * z / ((c + j) * (j + 1)))
        if j > abs(a_) + abs(b_) + 1 and nxt < 1 and u * nxt / (1 - nxt) < eps * max(abs(total), 1e-300):
            return j + 1
    raise ValueError(f"hypergeometric series needs more than {limit} terms "
                     f"(horizon {t_max} weeks, alpha {params.alpha})")


HORNER_MAX_TERMS = 48
MONTH_CELLS = 1 << 15  # months times rows in numpy at once: small enough for a core's cache


def _hyp2f1(a_: float, b_: float, c: str, z: str, terms: int) -> str:
    """SQL text of 2F1(a_, b_; c; z) truncated after ``terms`` terms.

    Short series use Horner form, ``1 + k1 (1 + k2 (1 + ...))`` with
    ``k_j = (a_+j-1)(b_+j-1) z / ((c+j-1) j)``: plain arithmetic that Spark
    compiles into generated code. Long series (small ``alpha`` with long
    horizons) run the same recurrence in an ``aggregate`` loop instead of one
    deeply nested expression.
    ``c`` and ``z`` are SQL expressions.

    The series is written as SQL text and parsed once: building the same tree
    one column operation at a time costs a round trip to the JVM per node.
    """
    if terms <= HORNER_MAX_TERMS:
        inner = "1.0D"
        for j in range(terms - 1, 0, -1):
            coef = (a_ + j - 1) * (b_ + j - 1) / j
            inner = f"(1.0D + {_num(coef)} * {z} / ({c} + {_num(float(j - 1))}) * {inner})"
        return inner
    jd = "CAST(_j AS DOUBLE)"
    u = f"_acc.u * ({_num(a_)} + {jd}) * ({_num(b_)} + {jd}) * {z} / (({c} + {jd}) * ({jd} + 1.0D))"
    return (f"aggregate(sequence(0, {terms - 2}), named_struct('u', 1.0D, 's', 1.0D), "
            f"(_acc, _j) -> named_struct('u', {u}, 's', _acc.s + {u}), _acc -> _acc.s)")


def _expected_purchases_at(r, alpha, a, b, t: str, x: str, tx: str, big_t: str, terms) -> str:
    """SQL text of Y(t) for one parameter set; ``t``, ``x``, ``tx``, ``big_t`` are SQL."""
    c = f"({_num(a + b - 1.0)} + {x})"
    z = f"({t} / ({_num(alpha)} + {big_t} + {t}))"
    series = _hyp2f1(a + b - 1.0 - r, a - 1.0, c, z, terms)
    h = f"(exp({_num(a - 1.0)} * ln(1.0D - {z})) * {series})"
    log_odds = (f"({_num(math.log(a))} - ln({_num(b - 1.0)} + {x}) + ({_num(r)} + {x}) * "
                f"(ln({_num(alpha)} + {big_t}) - ln({_num(alpha)} + {tx})))")
    denom = f"(1.0D + CASE WHEN {x} > 0 THEN exp({log_odds}) ELSE 0.0D END)"
    return f"({c} / {_num(a - 1.0)} * (1.0D - {h}) / {denom})"


def _column_sql(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def expected_purchases(params: BetaGeoParams, t_weeks: float, x: str = FREQUENCY,
                       tx: str = RECENCY_W, big_t: str = AGE_W,
                       terms: int | None = None) -> Column:
    """BG/NBD expected purchases in the next ``t_weeks`` weeks, Y(t); Y(0) = 0.

    ``x``, ``tx`` and ``big_t`` name the frequency, recency and age columns.
    The limit at ``a = 1`` is the mean of the values at ``1 -+ 1e-6``.
    """
    if t_weeks == 0:
        return F.lit(0.0)
    xs = f"CAST({_column_sql(x)} AS DOUBLE)"
    return F.expr(_expected_purchases(params, t_weeks, _num(float(t_weeks)), xs,
                                      _column_sql(tx), _column_sql(big_t), terms))


def _expected_purchases(params, t_max, t, xs, txs, ts, terms=None) -> str:
    """SQL text of Y(t); ``t_max`` bounds ``t`` and fixes the number of series terms."""
    r, alpha, a, b = params.r, params.alpha, params.a, params.b
    if terms is None:
        near = [BetaGeoParams(r, alpha, 1.0 - 1e-6, b), BetaGeoParams(r, alpha, 1.0 + 1e-6, b)]
        terms = max(series_terms(q, float(t_max)) for q in
                    (near if abs(a - 1.0) < 1e-6 else [params]))
    if abs(a - 1.0) < 1e-6:
        lo = _expected_purchases_at(r, alpha, 1.0 - 1e-6, b, t, xs, txs, ts, terms)
        hi = _expected_purchases_at(r, alpha, 1.0 + 1e-6, b, t, xs, txs, ts, terms)
        return f"(({lo} + {hi}) / 2.0D)"
    return _expected_purchases_at(r, alpha, a, b, t, xs, txs, ts, terms)


def purchases_at(params: BetaGeoParams, weeks: np.ndarray, x: np.ndarray, tx: np.ndarray, big_t: np.ndarray,
                 terms: int) -> np.ndarray:
    """Y(t) for each of ``weeks`` (first axis) and each row; the formula of ``expected_purchases`` on arrays."""
    r, alpha, a, b = params.r, params.alpha, params.a, params.b
    if abs(a - 1.0) < 1e-6:
        near = (BetaGeoParams(r, alpha, v, b) for v in (1.0 - 1e-6, 1.0 + 1e-6))
        return sum(purchases_at(p, weeks, x, tx, big_t, terms) for p in near) / 2.0
    c = a + b - 1.0 + x
    z = weeks[:, None] / (alpha + big_t + weeks[:, None])
    series = np.ones_like(z)
    for j in range(terms - 1, 0, -1):
        series *= z
        series *= (a + b - 2.0 - r + j) * (a - 2.0 + j) / j / (c + (j - 1))
        series += 1.0
    log_odds = math.log(a) - np.log(b - 1.0 + x) + (r + x) * (np.log(alpha + big_t) - np.log(alpha + tx))
    return c / (a - 1.0) * (1.0 - np.exp((a - 1.0) * np.log1p(-z)) * series) / (1.0 + np.where(x > 0, np.exp(log_odds), 0.0))


def _from_purchases(params: BetaGeoParams, weeks: np.ndarray, result) -> Column:
    """An array for each row, with what ``result`` makes of Y after each of ``weeks`` (first axis); NaN becomes null."""
    near = [BetaGeoParams(params.r, params.alpha, a, params.b) for a in (1.0 - 1e-6, 1.0 + 1e-6)]
    terms = max(series_terms(q, float(weeks.max())) for q in (near if abs(params.a - 1.0) < 1e-6 else [params]))
    rows = max(1, MONTH_CELLS // len(weeks))

    @F.arrow_udf("array<double>")
    def found(*columns: pa.Array) -> pa.Array:
        x, tx, big_t = (c.to_numpy(zero_copy_only=False).astype(float) for c in columns)
        with np.errstate(all="ignore"):
            parts = [result(purchases_at(params, weeks, x[i:i + rows], tx[i:i + rows], big_t[i:i + rows], terms)).T for i in range(0, len(x), rows)]
        values = np.concatenate(parts) if parts else np.zeros((0, 1))
        ends = np.arange(len(x) + 1, dtype=np.int32) * values.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.reshape(-1), pa.float64(), from_pandas=True))

    # Or each use of an element would work out the array again.
    return found.asNondeterministic()(F.col(FREQUENCY).cast(T.DoubleType()), F.col(RECENCY_W), F.col(AGE_W))


def _discounted(y: np.ndarray, months: int, rate: float) -> np.ndarray:
    """Discounted purchases of ``months`` months, from Y at the ends of months 0, 1, ..."""
    total = np.zeros(y.shape[1])
    for i in range(1, months + 1):
        total += (y[i] - y[i - 1]) / (1.0 + rate) ** i
    return total


def expected_purchases_by_month(params: BetaGeoParams, months: int,
                                weeks_per_month: float = WEEKS_PER_MONTH) -> Column:
    """Array of Y(i w) for i = 0..months (Y(0) = 0).

    Used for many months at once: they share one pass over the series, in numpy.
    """
    return _from_purchases(params, np.arange(months + 1) * weeks_per_month, lambda y: y)


def discounted_purchases_by_setting(params: BetaGeoParams, settings: list[tuple[int, float]],
                                    weeks_per_month: float = WEEKS_PER_MONTH) -> Column:
    """Array with the discounted purchases of each (months, monthly discount rate), all from one series of months."""
    weeks = np.arange(max(months for months, _ in settings) + 1) * weeks_per_month
    return _from_purchases(params, weeks, lambda y: np.stack([_discounted(y, months, rate) for months, rate in settings]))


def expected_order_value(params: GammaGammaParams, x: Column | None = None,
                         m: Column | None = None) -> Column:
    """Gamma-Gamma expected value of the next order; null when ``p x + q <= 1``."""
    x = F.col(FREQUENCY).cast(T.DoubleType()) if x is None else x
    m = F.col(MONETARY_AVG) if m is None else m
    den = F.lit(params.p) * x + F.lit(params.q) - F.lit(1.0)
    return F.when(den > 0, F.lit(params.p) * (F.lit(params.v) + x * m) / den)


def discounted_purchases(params: BetaGeoParams, months: int, discount: float = MONTHLY_DISCOUNT,
                         weeks_per_month: float = WEEKS_PER_MONTH) -> list[Column]:
    """Per month i = 1..months: (Y(i w) - Y((i - 1) w)) / (1 + d)^i."""
    terms = series_terms(params, months * weeks_per_month)
    ys = [F.lit(0.0)] + [expected_purchases(params, i * weeks_per_month, terms=terms)
                         for i in range(1, months + 1)]
    return [(ys[i] - ys[i - 1]) / F.lit((1.0 + discount) ** i) for i in range(1, months + 1)]


def lifetime_value(bg: BetaGeoParams, gg: GammaGammaParams, months: int = 6,
                   discount: float = MONTHLY_DISCOUNT,
                   weeks_per_month: float = WEEKS_PER_MONTH,
                   order_value: Column | None = None) -> Column:
    """Discounted lifetime value over ``months``: expected order value times the
    discounted monthly increments of expected purchases; null without an order value."""
    value = expected_order_value(gg) if order_value is None else order_value
    increments = discounted_purchases(bg, months, discount, weeks_per_month)
    total = increments[0]
    for inc in increments[1:]:
        total = total + inc
    return value * total


def score_lifetime(features: DataFrame, bg: BetaGeoParams, gg: GammaGammaParams,
                   months: int = 6, discount: float = MONTHLY_DISCOUNT) -> DataFrame:
    """Model rows plus 3- and 6-month expected purchases, expected order value and CLTV."""
    weeks = np.array([3.0 * SHORT_MONTH_WEEKS, 6.0 * SHORT_MONTH_WEEKS, *np.arange(months + 1) * WEEKS_PER_MONTH])
    found = _from_purchases(bg, weeks, lambda y: np.stack([y[0], y[1], _discounted(y[2:], months, discount)]))
    return features.withColumn("_found", found).withColumns({
        "exp_sales_3_month": F.col("_found")[0],
        "exp_sales_6_month": F.col("_found")[1],
        "exp_average_value": expected_order_value(gg),
    }).withColumn("cltv", F.col("exp_average_value") * F.col("_found")[2]).drop("_found")
