"""Trend-and-seasonality forecaster: the posterior mode of an additive model.

    y(t) = g(t) * (1 + X_mult . beta) + X_add . beta + noise

with a piecewise-linear trend ``g = k t + m + sum_j delta_j max(t - s_j, 0)``
or a saturating one ``g = cap * sigmoid(k t + m + sum_j delta_j max(t - s_j, 0))``,
Fourier seasonality and external regressors.  Priors: ``delta ~ Laplace(0,
tau)``, ``beta ~ Normal(0, scale^2)``, ``k, m ~ Normal(0, 5^2)``, noise
deviation ``sigma ~ half-Normal(0, 0.5^2)``.  Time is scaled to [0, 1] over
the training rows and ``y`` is divided by its largest absolute value.

The fit is damped Gauss-Newton on the negative log posterior.  The Laplace
prior is a smoothed absolute value whose smoothing shrinks to zero; the signs
of the slope changes are estimated next to them (a primal-dual Newton method),
so few steps are needed however little it is smoothed.  ``sigma`` is updated
in closed form after each step.  Everything here works on one series held in
NumPy arrays; Spark runs it once per group (see ``tillcast.models.grouped``).
"""

from __future__ import annotations

import math
from copy import copy
from dataclasses import dataclass, field, replace

import numpy as np

EPOCH = np.datetime64("1970-01-01T00:00:00", "us")
DAY_US = 86_400_000_000.0

# Periods (days) and default Fourier orders of the built-in seasonalities.
YEARLY_PERIOD, YEARLY_ORDER = 365.25, 10
WEEKLY_PERIOD, WEEKLY_ORDER = 7.0, 3
DAILY_PERIOD, DAILY_ORDER = 1.0, 4


@dataclass(frozen=True)
class Regressor:
    """An external regressor: its own prior scale and additive or multiplicative mode.

    ``mode=None`` takes the model's seasonality mode.  A ``binary`` (0/1) column
    is left as it is; others are standardised with the training mean and
    sample deviation.
    """

    name: str
    prior_scale: float = 10.0
    mode: str | None = None
    binary: bool = False


@dataclass(frozen=True)
class TrendSpec:
    """Model options.  ``None`` seasonal orders mean automatic choice by history length."""

    growth: str = "linear"
    changepoint_prior: float = 0.05
    seasonality_prior: float = 10.0
    seasonality_mode: str = "additive"
    n_changepoints: int = 25
    changepoint_range: float = 0.8
    yearly: int | None = None
    weekly: int | None = None
    daily: int | None = None
    seasonality: bool = True
    regressors: tuple[Regressor, ...] = ()
    interval_width: float = 0.8
    samples: int = 1000
    cap_factor: float = 1.2
    floor: float = 0.0

    def with_priors(self, changepoint: float, seasonality: float) -> "TrendSpec":
        return replace(self, changepoint_prior=changepoint, seasonality_prior=seasonality)

    @property
    def regressor_names(self) -> list[str]:
        return [r.name for r in self.regressors]


@dataclass
class Model:
    """A fitted model: everything needed to score new rows."""

    status: str
    n_train: int
    growth: str = "linear"
    t_start: float = 0.0
    t_scale: float = 1.0
    y_scale: float = 1.0
    floor: float = 0.0
    cap: float | None = None
    k: float | None = None
    m: float | None = None
    sigma: float | None = None
    cp_t: np.ndarray = field(default_factory=lambda: np.zeros(0))
    cp_days: np.ndarray = field(default_factory=lambda: np.zeros(0))
    delta: np.ndarray = field(default_factory=lambda: np.zeros(0))
    beta: np.ndarray = field(default_factory=lambda: np.zeros(0))
    terms: list[str] = field(default_factory=list)
    term_group: list[str] = field(default_factory=list)
    term_mode: list[str] = field(default_factory=list)
    term_period: list[float] = field(default_factory=list)
    term_order: list[int] = field(default_factory=list)
    term_center: list[float] = field(default_factory=list)
    term_scale: list[float] = field(default_factory=list)
    # False if the search was stopped at its last step, while it still improved the fit.
    converged: bool | None = None


def epoch_days(ds) -> np.ndarray:
    """Days since 1970-01-01 (with the time of day as a fraction) of dates or timestamps."""
    a = np.asarray(ds).astype("datetime64[us]")
    return (a - EPOCH).astype(np.int64) / DAY_US


def changepoint_indexes(n: int, n_changepoints: int = 25, changepoint_range: float = 0.8) -> np.ndarray:
    """Row indexes of the changepoints: evenly spaced over the first part of the rows.

    ``H = floor(range * n)``; with ``H >= 2`` there are ``C = min(n_changepoints, H - 1)``
    changepoints at ``round_half_even(i (H - 1) / C)``, ``i = 1..C``.
    """
    h = int(math.floor(n * changepoint_range))
    if h < 2 or n_changepoints <= 0:
        return np.zeros(0, dtype=np.int64)
    c = min(n_changepoints, h - 1)
    return np.rint(np.arange(1, c + 1) * (h - 1) / c).astype(np.int64)


def seasonal_terms(spec: TrendSpec, span_days: float, subdaily: bool) -> list[tuple[str, str, float, int]]:
    """``(name, group, period, n)`` of every Fourier term, sine then cosine per harmonic."""
    if not spec.seasonality:
        return []
    out: list[tuple[str, str, float, int]] = []
    plan = [
        ("yearly", spec.yearly, YEARLY_PERIOD, YEARLY_ORDER, span_days >= 730),
        ("weekly", spec.weekly, WEEKLY_PERIOD, WEEKLY_ORDER, span_days >= 14),
        ("daily", spec.daily, DAILY_PERIOD, DAILY_ORDER, subdaily and span_days >= 2),
    ]
    for group, order, period, default, auto_on in plan:
        n_order = (default if auto_on else 0) if order is None else int(order)
        for n in range(1, n_order + 1):
            out.append((f"{group}_sin_{n}", group, period, n))
            out.append((f"{group}_cos_{n}", group, period, n))
    return out


def fourier_value(days: np.ndarray, name: str, period: float, n: int) -> np.ndarray:
    x = 2.0 * np.pi * n * days / period
    return np.sin(x) if "_sin_" in name else np.cos(x)


class Waves:
    """The seasonal terms of a series' days, taken once for all models that are fitted on some of its rows."""

    def __init__(self, ds, rows: slice | np.ndarray = slice(None)):
        self.days, self.rows, self.found = epoch_days(ds), rows, {}

    def of(self, rows: slice | np.ndarray) -> "Waves":
        """Those of some of the series' rows."""
        part = copy(self)
        part.rows = rows
        return part

    def value(self, name: str, period: float, n: int) -> np.ndarray:
        if (name, period) not in self.found:
            self.found[name, period] = fourier_value(self.days, name, period, n)
        return self.found[name, period][self.rows]


def _feature_matrix(model: Model, days: np.ndarray, regs: np.ndarray | None, waves: Waves | None = None) -> np.ndarray:
    """The values of the model's terms; ``waves`` has the seasonal ones of the same days."""
    cols = []
    ri = 0
    for name, period, n, center, scale in zip(model.terms, model.term_period, model.term_order,
                                              model.term_center, model.term_scale):
        if period > 0:
            cols.append(waves.value(name, period, n) if waves else fourier_value(days, name, period, n))
        else:
            x = regs[:, ri]
            x = np.where(np.isnan(x), center, x)
            cols.append((x - center) / scale)
            ri += 1
    if not cols:
        return np.zeros((len(days), 0))
    return np.column_stack(cols)


def _hinges(t: np.ndarray, cp_t: np.ndarray) -> np.ndarray:
    if len(cp_t) == 0:
        return np.zeros((len(t), 0))
    return np.maximum(t[:, None] - cp_t[None, :], 0.0)


class _Problem:
    """Negative log posteriors of one series under several priors or terms, and their Gauss-Newton pieces.

    Between two changepoints the trend is a straight line.  Rows ascend by time
    and are laid out as short runs on one such line each (padded to equal
    length), so sums over rows are taken per run and then spread to the trend's
    parameters: an iteration costs one pass over the rows, not one per changepoint.

    ``X`` has one matrix of terms per model, or a single one that all share;
    ``tau`` and ``prior_scales`` have one row per model.
    """

    def __init__(self, t, y, cp_t, X, mult, growth, cap_s, tau, prior_scales):
        self.growth, self.cap_s, self.tau = growth, cap_s, tau[:, None]
        self.n, self.c, self.p = len(y), len(cp_t), X.shape[2]
        # Multiplicative terms come first.
        self.order = np.argsort(~mult.astype(bool), kind="stable")
        self.pm = int(np.sum(mult))
        self.beta_prec = 1.0 / np.square(prior_scales[:, self.order])
        first = np.unique(np.concatenate([[0], np.searchsorted(t, cp_t)])).astype(np.int64)
        size = -(-self.n // (self.c + 1))
        starts = np.concatenate([np.arange(a, b, size) for a, b in zip(first, [*first[1:], self.n])])
        lengths = np.diff(starts, append=self.n)
        self.shape = (len(starts), int(lengths.max()))
        run = np.repeat(np.arange(len(starts)), lengths)
        at = run * self.shape[1] + np.arange(self.n) - starts[run]
        t0 = t[starts]
        self.u, self.y, self.real = np.zeros((3, self.shape[0] * self.shape[1]))
        self.u[at], self.y[at], self.real[at] = t - t0[run], y, 1.0
        self.Xm, self.Xa = (np.zeros((len(X), len(self.y), len(cols))) for cols in np.split(self.order, [self.pm]))
        for xm, xa, x in zip(self.Xm, self.Xa, X):
            xm[at], xa[at] = (x if len(cols) == self.p else x[:, cols] for cols in np.split(self.order, [self.pm]))
        self.XaXa = self.Xa.transpose(0, 2, 1) @ self.Xa
        # Trend at the start of each run, then its slope there, from k, m and delta.
        level = np.column_stack([t0, np.ones_like(t0), _hinges(t0, cp_t)])
        slope = np.column_stack([np.ones_like(t0), np.zeros_like(t0), (cp_t[None, :] <= t0[:, None]).astype(float)])
        self.P = np.vstack([level, slope])

    def split(self, th):
        """``k``, ``m``, the slope changes, and the terms' coefficients in the order they were given."""
        beta = np.empty(self.p)
        beta[self.order] = th[2 + self.c:]
        return th[0], th[1], th[2:2 + self.c], beta

    @staticmethod
    def _of(stack, models):
        """The entries of ``models``, or the single entry that all models share."""
        return stack if len(stack) == 1 or len(stack) == len(models) else stack[models]

    def evaluate(self, th, models):
        """Sums of squared residuals of ``models`` at ``th``, and what ``normal`` needs there."""
        q, e, runs = 2 + self.c, 2 + self.c + self.pm, self.shape[0]
        lines = th[:, :q] @ self.P.T
        z = (lines[:, :runs, None] + lines[:, runs:, None] * self.u.reshape(self.shape)).reshape(len(th), -1)
        if self.growth == "logistic":
            s = 1.0 / (1.0 + np.exp(-np.clip(z, -60, 60)))
            g = self.cap_s * s
            dz = g * (1.0 - s)
        else:
            g, dz = z, np.broadcast_to(self.real, z.shape)
        f = g
        if self.pm:
            scale = 1.0 + (self._of(self.Xm, models) @ th[:, q:e, None])[:, :, 0]
            f, dz = g * scale, dz * scale
        if self.pm < self.p:
            f = f + (self._of(self.Xa, models) @ th[:, e:, None])[:, :, 0]
        r = (self.y - f) * self.real
        return np.einsum("kn,kn->k", r, r), (dz * self.real, g * self.real, r)

    def normal(self, th, models, parts):
        """``J'J`` and ``J'r`` of the residuals ``r`` of ``models`` at ``th``."""
        # The slopes of the fit by the trend's argument, and the trend.
        dz, g, r = parts
        k, (runs, size) = len(r), self.shape
        q, e = 2 + self.c, 2 + self.c + self.pm
        w = np.stack([dz.reshape(k, runs, size), (dz * self.u).reshape(k, runs, size)], axis=2)
        H, out = np.empty((k, q + self.p, q + self.p)), np.empty((k, q + self.p))
        squares = w @ w.transpose(0, 1, 3, 2)
        lines = squares[..., :1] * self.P[:runs, None] + squares[..., 1:] * self.P[runs:, None]
        H[:, :q, :q] = self._spread(lines)
        out[:, :q] = self._spread(w @ r.reshape(k, runs, size, 1))[:, :, 0]
        if self.pm:
            Gm = g[:, :, None] * self._of(self.Xm, models)
            H[:, :q, q:e] = self._spread(w @ Gm.reshape(k, runs, size, -1))
            H[:, q:e, q:e] = Gm.transpose(0, 2, 1) @ Gm
            out[:, q:e] = (r[:, None] @ Gm)[:, 0]
        if self.pm < self.p:
            Xa = self._of(self.Xa, models)
            H[:, :q, e:] = self._spread(w @ Xa.reshape(len(Xa), runs, size, -1))
            H[:, e:, e:] = self._of(self.XaXa, models)
            out[:, e:] = (r[:, None] @ Xa)[:, 0]
            if self.pm:
                H[:, q:e, e:] = Gm.transpose(0, 2, 1) @ Xa
                H[:, e:, q:e] = H[:, q:e, e:].transpose(0, 2, 1)
        H[:, q:, :q] = H[:, :q, q:].transpose(0, 2, 1)
        return H, out

    def _spread(self, sums):
        """Sums per run, of the rows and of the rows by time, as sums per parameter of the trend."""
        k, runs, _, p = sums.shape
        return self.P.T @ sums.transpose(0, 2, 1, 3).reshape(k, 2 * runs, p)

    def objective(self, th, models, rss, sigma, eps):
        delta, beta = th[:, 2:2 + self.c], th[:, 2 + self.c:]
        size = np.sqrt(delta * delta + np.square(eps)[:, None]) / self.tau[models]
        prior = ((th[:, 0] ** 2 + th[:, 1] ** 2) / 50.0 + size.sum(axis=1)
                 + 0.5 * (self.beta_prec[models] * beta * beta).sum(axis=1))
        return 0.5 * rss / sigma ** 2 + self.n * np.log(sigma) + 2.0 * sigma ** 2 + prior

    def prior_pieces(self, th, models, eps, sign):
        """Slopes and curvatures of the prior's negative logarithm at ``th``, given estimates of the signs of ``delta``."""
        delta = th[:, 2:2 + self.c]
        size = np.sqrt(delta * delta + np.square(eps)[:, None])
        slope, curve = np.empty(th.shape), np.empty(th.shape)
        slope[:, :2], curve[:, :2] = th[:, :2] / 25.0, 1.0 / 25.0
        slope[:, 2:2 + self.c] = delta / (self.tau[models] * size)
        curve[:, 2:2 + self.c] = (1.0 - sign * delta / size) / (self.tau[models] * size)
        curve[:, 2 + self.c:] = self.beta_prec[models]
        slope[:, 2 + self.c:] = curve[:, 2 + self.c:] * th[:, 2 + self.c:]
        return slope, curve

    @staticmethod
    def best_sigma(rss, n):
        s2 = (-n + np.sqrt(n * n + 16.0 * rss)) / 8.0
        return np.maximum(np.sqrt(np.maximum(s2, 0.0)), 1e-6)


class _LinearProblem(_Problem):
    """The same for fits that are linear in all parameters: a straight trend and additive terms.

    Products of the rows are summed up once.  The search needs only these sums,
    so its steps cost the same however long the series is.
    """

    def __init__(self, t, y, cp_t, X, tau, prior_scales):
        self.tau, self.n, self.c, self.p = tau[:, None], len(y), len(cp_t), X.shape[2]
        self.order, self.beta_prec = np.arange(self.p), 1.0 / np.square(prior_scales)
        first = np.unique(np.concatenate([[0], np.searchsorted(t, cp_t)])).astype(np.int64)
        self.lengths, t0, self.y, self.X = np.diff(first, append=self.n), t[first], y, X
        self.u, q = t - np.repeat(t0, self.lengths), 2 + self.c
        # Trend at the start of each straight run, then its slope there, from k, m and delta.
        level = np.column_stack([t0, np.ones_like(t0), _hinges(t0, cp_t)])
        slope = np.column_stack([np.ones_like(t0), np.zeros_like(t0), (cp_t[None, :] <= t0[:, None]).astype(float)])
        self.P, self.yy = np.vstack([level, slope]), y @ y
        lines, ends = np.stack([np.ones(self.n), self.u]), first + self.lengths
        by_run = lambda values: np.stack([lines[:, a:b] @ values[a:b] for a, b in zip(first, ends)], axis=1)
        own = by_run(np.column_stack([lines.T, y]))
        trend = (own[..., :1] * level + own[..., 1:2] * slope).reshape(-1, q)
        self.JtJ, self.Jty = np.empty((len(X), q + self.p, q + self.p)), np.empty((len(X), q + self.p))
        self.JtJ[:, :q, :q], self.Jty[:, :q] = self.P.T @ trend, self.P.T @ own[..., 2].ravel()
        for JtJ, Jty, x in zip(self.JtJ, self.Jty, X):
            JtJ[:q, q:] = self.P.T @ by_run(x).reshape(-1, self.p)
            JtJ[q:, :q], JtJ[q:, q:], Jty[q:] = JtJ[:q, q:].T, x.T @ x, y @ x

    def evaluate(self, th, models):
        Jty = self._of(self.Jty, models)
        Jtr = Jty - (self._of(self.JtJ, models) @ th[:, :, None])[:, :, 0]
        rss = self.yy - np.einsum("kp,kp->k", th, Jty + Jtr)
        # Of an almost perfect fit the difference of the sums has few digits left.
        for i in np.flatnonzero(~(rss > 1e-4 * self.yy)):
            at, slope = np.split(self.P @ th[i, :2 + self.c], 2)
            x = self.X[models[i] if len(self.X) > 1 else 0]
            r = self.y - np.repeat(at, self.lengths) - np.repeat(slope, self.lengths) * self.u - x @ th[i, 2 + self.c:]
            rss[i] = r @ r
        return rss, (Jtr,)

    def normal(self, th, models, parts):
        return self._of(self.JtJ, models), parts[0]


def _solve(H, g):
    try:
        return np.linalg.solve(H, g[:, :, None])[:, :, 0]
    except np.linalg.LinAlgError:
        if len(H) > 1:
            return np.concatenate([_solve(H[i:i + 1], g[i:i + 1]) for i in range(len(H))])
        return np.linalg.lstsq(H[0], g[0], rcond=None)[0][None]


def _optimise(pb: _Problem, th: np.ndarray, max_iter: int = 80) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parameters and noise of each model's posterior mode, and whether its search ended before its last step.

    The models are searched side by side, each with its own damping, smoothing and end.
    """
    eps_min, n_models, changes = 1e-6, len(th), slice(2, 2 + pb.c)
    best, noise, converged = th.copy(), np.ones(n_models), np.zeros(n_models, dtype=bool)
    live = np.arange(n_models)
    eps, lam = np.full(n_models, 0.1), np.full(n_models, 1e-6)
    steps, tries = np.zeros((2, n_models), dtype=int)
    rss, parts = pb.evaluate(th, live)
    JtJ, Jtr = (np.array(np.broadcast_to(v, (n_models, *v.shape[1:]))) for v in pb.normal(th, live, parts))
    sigma, sign = pb.best_sigma(rss, pb.n), np.zeros((n_models, pb.c))
    every = np.arange(th.shape[1])
    while len(live):
        obj = pb.objective(th, live, rss, sigma, eps)
        slope, curve = pb.prior_pieces(th, live, eps, sign)
        H = JtJ / np.square(sigma)[:, None, None]
        diagonal = H[:, every, every] + curve
        H[:, every, every] = diagonal + lam[:, None] * (diagonal + 1e-12)
        step = _solve(H, Jtr / np.square(sigma)[:, None] - slope)
        cand = th + step
        finite = np.isfinite(cand).all(axis=1)
        cand[~finite] = th[~finite]
        c_rss, parts = pb.evaluate(cand, live)
        c_obj = pb.objective(cand, live, c_rss, sigma, eps)
        good = finite & (c_obj <= obj + 1e-12 * np.abs(obj))
        tries = np.where(good, 0, tries + 1)
        lam = np.where(good, np.maximum(lam / 10.0, 1e-10), np.maximum(lam * 10.0, 1e-8))
        stuck = tries == 12
        small = (np.abs(cand - th).max(axis=1) < 1e-6) | (obj - c_obj <= 1e-7 * (1.0 + np.abs(obj)))
        # A heavily damped step is small wherever it starts, so it doesn't end a search.
        ended = (eps <= eps_min) & (stuck | (good & small & (lam <= 1e-3)))
        size = np.sqrt(np.square(th[:, changes]) + np.square(eps)[:, None])
        ratio = th[:, changes] / size
        ahead = np.clip(ratio + (1.0 - sign * ratio) * step[:, changes] / size, -1.0, 1.0)
        sign = np.where(good[:, None], ahead, 0.97 * sign)
        th, rss = np.where(good[:, None], cand, th), np.where(good, c_rss, rss)
        sigma = np.where(good, pb.best_sigma(rss, pb.n), sigma)
        eps = np.where(good | stuck, np.maximum(eps * 0.03, eps_min), eps)
        steps, tries = steps + (good | stuck), np.where(stuck, 0, tries)
        out = ended | (steps >= max_iter)
        if out.any():
            best[live[out]], noise[live[out]], converged[live[out]] = th[out], sigma[out], ended[out]
        again = np.flatnonzero(good & ~out)
        if len(again):
            JtJ[again], Jtr[again] = pb.normal(th[again], live[again], [v[again] for v in parts])
        if out.any():
            live, th, rss, sigma, eps, lam, steps, tries, JtJ, Jtr, sign = (
                v[~out] for v in (live, th, rss, sigma, eps, lam, steps, tries, JtJ, Jtr, sign))
    return best, noise, converged


def fit(ds, y, regs: np.ndarray | None, spec: TrendSpec, cap: float | None = None, waves: Waves | None = None) -> Model:
    """Fit one series.  ``ds`` sorted ascending; ``regs`` has one column per spec regressor."""
    return fit_each(ds, y, [regs], [spec], cap, waves)[0]


def fit_each(ds, y, regs: list[np.ndarray | None], specs: list[TrendSpec], cap: float | None = None,
             waves: Waves | None = None) -> list[Model]:
    """Fit one series with each of ``specs``; models of one shape are searched together.

    ``waves`` may have the seasonal terms of ``ds``, if other fits share them.
    """
    waves = waves or Waves(ds)
    drafts = [_draft(ds, y, r, spec, cap, waves) for r, spec in zip(regs, specs)]
    alike: dict[tuple, list[int]] = {}
    for i, (model, parts) in enumerate(drafts):
        if parts:
            key = (model.growth, model.cap, model.floor, tuple(model.cp_t), tuple(parts["mult"]))
            alike.setdefault(key, []).append(i)
    for members in alike.values():
        _search([drafts[i][0] for i in members], [drafts[i][1] for i in members])
    return [model for model, _ in drafts]


def _draft(ds, y, regs, spec: TrendSpec, cap: float | None, waves: Waves) -> tuple[Model, dict]:
    """A model without its parameters, and the scaled rows, terms and priors that its search needs."""
    ds = np.asarray(ds)
    y = np.asarray(y, dtype=float)
    n = len(y)
    if n < 2:
        return Model(status="too_short", n_train=n, growth=spec.growth), {}
    days = epoch_days(ds)
    t_start, span = float(days[0]), float(days[-1] - days[0])
    t_scale = span if span > 0 else 1.0
    t = (days - t_start) / t_scale
    floor = float(spec.floor)
    if spec.growth == "logistic":
        if cap is None:
            cap = spec.cap_factor * float(np.max(y))
        if not cap > floor:
            return Model(status="bad_cap", n_train=n, growth=spec.growth), {}
    y_scale = float(np.max(np.abs(y - floor)))
    if not y_scale > 0:
        y_scale = 1.0
    ys = (y - floor) / y_scale
    cap_s = None if cap is None else (cap - floor) / y_scale

    cp_idx = changepoint_indexes(n, spec.n_changepoints, spec.changepoint_range)
    cp_t = t[cp_idx]
    subdaily = n > 1 and float(np.min(np.diff(days))) < 1.0 - 1e-9
    model = Model(status="ok", n_train=n, growth=spec.growth, t_start=t_start, t_scale=t_scale,
                  y_scale=y_scale, floor=floor, cap=cap, cp_t=cp_t, cp_days=days[cp_idx])
    for name, group, period, order in seasonal_terms(spec, span, subdaily):
        model.terms.append(name)
        model.term_group.append(group)
        model.term_mode.append(spec.seasonality_mode)
        model.term_period.append(period)
        model.term_order.append(order)
        model.term_center.append(0.0)
        model.term_scale.append(1.0)
    prior_scales = [spec.seasonality_prior] * len(model.terms)
    for j, r in enumerate(spec.regressors):
        x = regs[:, j].astype(float)
        x = np.where(np.isnan(x), 0.0, x)
        if r.binary:
            center, scale = 0.0, 1.0
        else:
            center = float(np.mean(x))
            scale = float(np.std(x, ddof=1)) if n > 1 else 0.0
            if not scale > 0:
                scale = 1.0
        model.terms.append(r.name)
        model.term_group.append(r.name)
        model.term_mode.append(r.mode or spec.seasonality_mode)
        model.term_period.append(0.0)
        model.term_order.append(0)
        model.term_center.append(center)
        model.term_scale.append(scale)
        prior_scales.append(r.prior_scale)

    X = _feature_matrix(model, days, regs, waves)
    mult = np.array([m_ == "multiplicative" for m_ in model.term_mode], dtype=bool)
    return model, {"t": t, "y": ys, "X": X, "mult": mult, "cap": cap_s, "tau": spec.changepoint_prior,
                   "scales": np.asarray(prior_scales, dtype=float)}


def _search(models: list[Model], parts: list[dict]) -> None:
    """Set the parameters of models of one series that have the same changepoints, growth and modes of terms."""
    first = parts[0]
    t, ys, cap_s = first["t"], first["y"], first["cap"]
    shared = all(np.array_equal(p["X"], first["X"]) for p in parts[1:])
    X = first["X"][None] if shared else np.stack([p["X"] for p in parts])
    priors = np.array([p["tau"] for p in parts]), np.stack([p["scales"] for p in parts])
    if models[0].growth == "linear" and not first["mult"].any():
        pb = _LinearProblem(t, ys, models[0].cp_t, X, *priors)
    else:
        pb = _Problem(t, ys, models[0].cp_t, X, first["mult"], models[0].growth, cap_s, *priors)
    th0 = np.zeros(2 + pb.c + pb.p)
    if models[0].growth == "logistic":
        lo, hi = 1e-3, 1 - 1e-3
        r0 = min(max(ys[0] / cap_s, lo), hi)
        r1 = min(max(ys[-1] / cap_s, lo), hi)
        l0, l1 = math.log(r0 / (1 - r0)), math.log(r1 / (1 - r1))
        th0[0], th0[1] = l1 - l0, l0
    else:
        th0[0] = (ys[-1] - ys[0]) / max(t[-1] - t[0], 1e-12)
        th0[1] = ys[0] - th0[0] * t[0]
    found = _optimise(pb, np.repeat(th0[None], len(models), axis=0))
    for model, th, sigma, converged in zip(models, *found):
        k, m, delta, beta = pb.split(th)
        # A saturating trend is stored by its offset -m / k, which a slope of exactly 0 doesn't have.
        model.k, model.m, model.sigma = float(k) or 1e-12, float(m), float(sigma)
        model.delta, model.beta, model.converged = delta.copy(), beta, bool(converged)


def components(model: Model, ds, regs: np.ndarray | None) -> dict[str, np.ndarray]:
    """Trend (euros), each seasonal group and regressor, the mode totals, and ``yhat``.

    Additive parts are in euros and multiplicative parts fractions, so
    ``yhat = trend * (1 + multiplicative_terms) + additive_terms`` when the
    floor is 0.
    """
    days = epoch_days(ds)
    t = (days - model.t_start) / model.t_scale
    z = model.k * t + model.m + _hinges(t, model.cp_t) @ model.delta
    if model.growth == "logistic":
        g = ((model.cap - model.floor) / model.y_scale) / (1.0 + np.exp(-np.clip(z, -60, 60)))
    else:
        g = z
    X = _feature_matrix(model, days, regs)
    out: dict[str, np.ndarray] = {"trend": g * model.y_scale + model.floor}
    mult_tot = np.zeros(len(days))
    add_tot = np.zeros(len(days))
    groups: dict[str, np.ndarray] = {}
    for j, (grp, mode) in enumerate(zip(model.term_group, model.term_mode)):
        part = X[:, j] * model.beta[j]
        if mode == "multiplicative":
            mult_tot += part
        else:
            part = part * model.y_scale
            add_tot += part
        groups[grp] = groups.get(grp, 0.0) + part
    out.update(groups)
    out["multiplicative_terms"] = mult_tot
    out["additive_terms"] = add_tot
    out["yhat"] = (g * (1.0 + mult_tot)) * model.y_scale + model.floor + add_tot
    return out


def predict(model: Model, ds, regs: np.ndarray | None) -> np.ndarray:
    return components(model, ds, regs)["yhat"]


def seed_of(*keys) -> np.random.Generator:
    """A generator seeded from group key values, never from the partition."""
    words = []
    for k in keys:
        if isinstance(k, str):
            v = int.from_bytes(k.encode()[:8].ljust(8, b"\0"), "little")
        elif hasattr(k, "toordinal"):
            v = int(k.toordinal())
        elif isinstance(k, np.datetime64):
            v = int(k.astype("datetime64[D]").astype(np.int64))
        else:
            v = int(k)
        words += [v & 0xFFFFFFFF, (v >> 32) & 0xFFFFFFFF]
    return np.random.default_rng(words or [0])


def intervals(model: Model, ds, regs: np.ndarray | None, rng: np.random.Generator,
              width: float = 0.8, samples: int = 1000) -> tuple[np.ndarray, np.ndarray]:
    """Central ``width`` interval from simulated trend changes and observation noise.

    Future changepoints arrive at the historical rate with Laplace slope
    changes of the fitted mean size; noise is Gaussian with the fitted sigma.
    """
    days = epoch_days(ds)
    t = (days - model.t_start) / model.t_scale
    z = model.k * t + model.m + _hinges(t, model.cp_t) @ model.delta
    n_cp = len(model.cp_t)
    t_max = float(np.max(t)) if len(t) else 1.0
    lam = float(np.mean(np.abs(model.delta))) + 1e-8 if n_cp else 0.0
    zs = np.repeat(z[None, :], samples, axis=0)
    if n_cp and t_max > 1.0:
        counts = rng.poisson(n_cp * (t_max - 1.0), size=samples)
        kmax = int(counts.max()) if samples else 0
        if kmax > 0:
            loc = rng.uniform(1.0, t_max, size=(samples, kmax))
            dlt = rng.laplace(0.0, lam, size=(samples, kmax))
            dlt[np.arange(kmax)[None, :] >= counts[:, None]] = 0.0
            zs = zs + np.einsum("sk,stk->st", dlt, np.maximum(t[None, :, None] - loc[:, None, :], 0.0))
    if model.growth == "logistic":
        gs = ((model.cap - model.floor) / model.y_scale) / (1.0 + np.exp(-np.clip(zs, -60, 60)))
    else:
        gs = zs
    X = _feature_matrix(model, days, regs)
    mult = np.array([m_ == "multiplicative" for m_ in model.term_mode], dtype=bool)
    xm = X[:, mult] @ model.beta[mult] if mult.any() else np.zeros(len(days))
    xa = X[:, ~mult] @ model.beta[~mult] if (~mult).any() else np.zeros(len(days))
    noise = rng.normal(0.0, model.sigma, size=gs.shape)
    ydraw = (gs * (1.0 + xm[None, :]) + xa[None, :] + noise) * model.y_scale + model.floor
    lo, hi = np.quantile(ydraw, [(1.0 - width) / 2.0, (1.0 + width) / 2.0], axis=0)
    return lo, hi
