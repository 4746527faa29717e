"""Spark side of the forecaster: one fit per group, run on executors through Arrow.

Rows of many series travel in one DataFrame; ``groupBy(keys).applyInPandas``
hands each group (one series, or one series up to one cutoff) to NumPy.  A
group is bounded by the length of one series, never by the data volume;
scale comes from the number of groups.  The grouping keys are hash
partitioned into an explicit number of partitions first, so adaptive
execution does not fold many CPU-heavy groups into a few tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.models import trend as tr

MODEL_FIELDS = [
    T.StructField("status", T.StringType()),
    T.StructField("n_train", T.LongType()),
    T.StructField("growth", T.StringType()),
    T.StructField("t_start", T.DoubleType()),
    T.StructField("t_scale", T.DoubleType()),
    T.StructField("y_scale", T.DoubleType()),
    T.StructField("floor", T.DoubleType()),
    T.StructField("cap", T.DoubleType()),
    T.StructField("k", T.DoubleType()),
    T.StructField("m", T.DoubleType()),
    T.StructField("sigma", T.DoubleType()),
    T.StructField("cp_t", T.ArrayType(T.DoubleType())),
    T.StructField("changepoints", T.ArrayType(T.DateType())),
    T.StructField("delta", T.ArrayType(T.DoubleType())),
    T.StructField("beta", T.ArrayType(T.DoubleType())),
    T.StructField("terms", T.ArrayType(T.StringType())),
    T.StructField("term_group", T.ArrayType(T.StringType())),
    T.StructField("term_mode", T.ArrayType(T.StringType())),
    T.StructField("term_period", T.ArrayType(T.DoubleType())),
    T.StructField("term_order", T.ArrayType(T.IntegerType())),
    T.StructField("term_center", T.ArrayType(T.DoubleType())),
    T.StructField("term_scale", T.ArrayType(T.DoubleType())),
    T.StructField("converged", T.BooleanType()),
]
MODEL_COLUMNS = [f.name for f in MODEL_FIELDS]


def term_label(name: str, mode: str, period: float, center: float) -> str:
    """Display name of a model term; a regressor shows its mode and centre."""
    return name if period > 0 else f"{name}:{mode}:{center:.6g}"


def model_record(m: tr.Model) -> dict:
    """A fitted model as one row of the model table; a group without a fit has no parameters.

    A saturating trend is stored as ``cap / (1 + exp(-k (t - m)))``, so ``m``
    is the time at which the first segment reaches half the cap.
    """
    if m.status != "ok":
        return dict.fromkeys(MODEL_COLUMNS) | {"status": m.status, "n_train": int(m.n_train), "growth": m.growth}
    cp_dates = [np.datetime64(int(np.floor(d)), "D").astype(object) for d in m.cp_days]
    return {
        "status": m.status, "n_train": int(m.n_train), "growth": m.growth,
        "t_start": m.t_start, "t_scale": m.t_scale, "y_scale": m.y_scale, "floor": m.floor,
        "cap": m.cap, "k": m.k, "m": -m.m / m.k if m.growth == "logistic" else m.m, "sigma": m.sigma,
        "cp_t": [float(x) for x in m.cp_t], "changepoints": cp_dates,
        "delta": [float(x) for x in m.delta], "beta": [float(x) for x in m.beta],
        "terms": [term_label(n, md, p, c) for n, md, p, c in
                  zip(m.terms, m.term_mode, m.term_period, m.term_center)],
        "term_group": list(m.term_group), "term_mode": list(m.term_mode),
        "term_period": [float(x) for x in m.term_period],
        "term_order": [int(x) for x in m.term_order],
        "term_center": [float(x) for x in m.term_center],
        "term_scale": [float(x) for x in m.term_scale],
        "converged": m.converged,
    }


def _seq(v) -> list:
    """A list from an array cell that may be None, a list or a NumPy array."""
    if v is None:
        return []
    if isinstance(v, float) and np.isnan(v):
        return []
    return list(v)


def model_from_record(r) -> tr.Model:
    """Rebuild a model from a model-table row (a dict, a Row or a pandas Series)."""
    g = r.__getitem__
    names = [t.split(":")[0] for t in _seq(g("terms"))]
    return tr.Model(
        status=g("status"), n_train=int(g("n_train")), growth=g("growth"), t_start=g("t_start"),
        t_scale=g("t_scale"), y_scale=g("y_scale"), floor=g("floor"), cap=g("cap"), k=g("k"),
        m=-g("k") * g("m") if g("growth") == "logistic" else g("m"), sigma=g("sigma"), cp_t=np.asarray(_seq(g("cp_t")), float),
        delta=np.asarray(_seq(g("delta")), float), beta=np.asarray(_seq(g("beta")), float),
        terms=names, term_group=_seq(g("term_group")), term_mode=_seq(g("term_mode")),
        term_period=[float(x) for x in _seq(g("term_period"))],
        term_order=[int(x) for x in _seq(g("term_order"))],
        term_center=[float(x) for x in _seq(g("term_center"))],
        term_scale=[float(x) for x in _seq(g("term_scale"))], converged=g("converged"))


def _key_fields(df: DataFrame, keys: list[str]) -> list[T.StructField]:
    return [df.schema[k] for k in keys]


def _regs(pdf: pd.DataFrame, spec: tr.TrendSpec) -> np.ndarray | None:
    if not spec.regressors:
        return None
    return pdf[spec.regressor_names].to_numpy(dtype=float, na_value=np.nan)


def _ds(pdf: pd.DataFrame) -> np.ndarray:
    return pdf["ds"].to_numpy().astype("datetime64[us]")


def spread(df: DataFrame, keys: list[str], per_core: int = 3) -> DataFrame:
    """Hash partition by ``keys`` into a fixed number of partitions for CPU-heavy groups.

    At least ``per_core`` partitions per core, and no fewer than the
    session's shuffle partitions, which a large cluster sets to match its
    data.  An explicit count keeps adaptive execution from merging them.
    """
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    n = max(spark.sparkContext.defaultParallelism * per_core, shuffle, 1)
    return df.repartition(n, *keys)


def fit_table(df: DataFrame, keys: list[str], spec: tr.TrendSpec,
              cap_col: str | None = None) -> DataFrame:
    """One model row per group of ``df`` (columns ``keys``, ``ds``, ``y``, regressors).

    Rows with a null ``y`` are ignored.  A group that cannot be fitted gets a
    status such as ``too_short`` and null parameters.
    """
    schema = T.StructType(_key_fields(df, keys) + MODEL_FIELDS)
    cols = [*keys, "ds", "y", *spec.regressor_names] + ([cap_col] if cap_col else [])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf[pdf["y"].notna()].sort_values("ds", kind="stable")
        key_vals = {k: pdf[k].iloc[0] for k in keys} if len(pdf) else None
        if key_vals is None:
            return pd.DataFrame(columns=schema.names)
        cap = float(pdf[cap_col].iloc[0]) if cap_col and pd.notna(pdf[cap_col].iloc[0]) else None
        m = tr.fit(_ds(pdf), pdf["y"].to_numpy(float), _regs(pdf, spec), spec, cap=cap)
        return pd.DataFrame([{**key_vals, **model_record(m)}], columns=schema.names)

    return spread(df.select(*cols), keys).groupBy(*keys).applyInPandas(run, schema)


def _forecast_schema(df: DataFrame, keys: list[str], trend: bool) -> T.StructType:
    names = ["yhat_lower", "yhat", "yhat_upper", *(["trend"] if trend else [])]
    return T.StructType(_key_fields(df, keys) + [df.schema["ds"], T.StructField("lead", T.IntegerType())]
                        + [T.StructField(n, T.DoubleType()) for n in names])


def _forecast_rows(train: pd.DataFrame, fut: pd.DataFrame, keys: list[str], seed_cols: list[str], spec: tr.TrendSpec,
                   cap: float | None, intervals: bool = True, waves: tr.Waves | None = None) -> pd.DataFrame:
    """Forecasts of the rows ``fut`` of one group by the model fitted on its rows ``train``."""
    m = tr.fit(_ds(train), train["y"].to_numpy(float), _regs(train, spec), spec, cap, waves)
    out = fut[[*keys, "ds", "lead"]].copy()
    out["lead"] = out["lead"].astype("int32")
    if m.status != "ok":
        out["yhat_lower"] = out["yhat"] = out["yhat_upper"] = out["trend"] = np.nan
        return out
    regs = _regs(fut, spec)
    parts = tr.components(m, _ds(fut), regs)
    yhat, out["trend"] = parts["yhat"], parts["trend"]
    if intervals:
        rng = tr.seed_of(*[fut[c].iloc[0] for c in seed_cols])
        lo, hi = tr.intervals(m, _ds(fut), regs, rng, spec.interval_width, spec.samples)
        lo, hi = np.minimum(lo, yhat), np.maximum(hi, yhat)
    else:
        lo = hi = np.full(len(fut), np.nan)
    out["yhat_lower"], out["yhat"], out["yhat_upper"] = lo, yhat, hi
    return out


def forecast(df: DataFrame, keys: list[str], spec: tr.TrendSpec, cap_col: str | None = None,
             intervals: bool = True, seed_cols: list[str] | None = None, trend: bool = False) -> DataFrame:
    """Fit each group on its past rows and forecast its future rows.

    ``df`` holds, per group, training rows (``_future`` false, ``y`` set) and
    horizon rows (``_future`` true, with ``lead`` and regressor values).  A
    regressor missing on a horizon row takes its training centre, so it adds
    nothing.  A group that cannot be fitted (fewer than two training rows)
    keeps its horizon rows with null forecasts.  Intervals are drawn
    from a generator seeded by the group key, so reruns agree.  ``trend``
    adds a column with the trend alone.
    """
    schema = _forecast_schema(df, keys, trend)
    cols = [*keys, "ds", "y", "_future", "lead", *spec.regressor_names] + ([cap_col] if cap_col else [])
    seed_cols = seed_cols or keys

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds", kind="stable")
        train = pdf[(~pdf["_future"].astype(bool)) & pdf["y"].notna()]
        fut = pdf[pdf["_future"].astype(bool)]
        if len(fut) == 0:
            return pd.DataFrame(columns=schema.names)
        cap = None
        if cap_col:
            cv = pdf[cap_col].dropna()
            cap = float(cv.iloc[0]) if len(cv) else None
        return _forecast_rows(train, fut, keys, seed_cols, spec, cap, intervals)[schema.names]

    return spread(df.select(*cols), keys).groupBy(*keys).applyInPandas(run, schema)


def _by_origin(run, schema: T.StructType, series: DataFrame, ahead: DataFrame, keys: list[str], regs: list[str],
               parts: int) -> DataFrame:
    """Rows that ``run(past, ahead, waves)`` makes of each origin's earlier and later rows.

    The last of ``keys`` is the origin.  A series' origins are dealt to
    ``parts`` tasks.  Each gets the series once and cuts what came before its
    origins from it, so what is shipped doesn't grow with their number.
    """
    *own, origin = keys

    def each(rows: pd.DataFrame, later: pd.DataFrame) -> pd.DataFrame:
        rows, out = rows[rows["y"].notna()].sort_values("ds", kind="stable"), []
        rows["ds"] = _ds(rows)
        times = rows["ds"].to_numpy()
        waves = tr.Waves(times)
        for at, group in later.sort_values("ds", kind="stable").groupby(origin):
            n = np.searchsorted(times, np.datetime64(at, "us"))
            out.append(run(rows[:n], group, waves.of(slice(n))))
        return pd.concat(out, ignore_index=True)[schema.names] if out else pd.DataFrame(columns=schema.names)

    by = [*own, "_part"]
    copies = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("_part")
    past = series.select(*own, "ds", "y", *(F.col(r).cast("double").alias(r) for r in regs), copies)
    # Aliased, as both sides are often made from the same tables.
    dealt = ahead.select(*(F.col(c).alias(c) for c in ahead.columns), F.pmod(F.xxhash64(origin), F.lit(parts)).cast("int").alias("_part"))
    return spread(past, by).groupBy(*by).cogroup(spread(dealt, by).groupBy(*by)).applyInPandas(each, schema)


def forecast_origins(series: DataFrame, ahead: DataFrame, keys: list[str], spec: tr.TrendSpec, cap: float | None = None,
                     trend: bool = False, parts: int = 4) -> DataFrame:
    """Forecast the rows of ``ahead`` (``keys``, ``ds``, ``lead``, regressors), each origin from the series' rows before it.

    The last of ``keys`` is the origin, the others say whose ``series`` it is.
    Results are those of ``forecast``.
    """
    schema = _forecast_schema(ahead, keys, trend)

    def run(past: pd.DataFrame, later: pd.DataFrame, waves: tr.Waves) -> pd.DataFrame:
        return _forecast_rows(past, later, keys, keys, spec, cap, waves=waves)

    cols = [*keys, "ds", "lead", *spec.regressor_names]
    return _by_origin(run, schema, series, ahead.select(*cols), keys, spec.regressor_names, parts)


def fit_origins(series: DataFrame, origins: DataFrame, keys: list[str], spec: tr.TrendSpec, parts: int = 4) -> DataFrame:
    """One model row for each of ``origins``, fitted on the series' rows before it; without any there is no row."""
    schema = T.StructType(_key_fields(origins, keys) + MODEL_FIELDS)

    def run(past: pd.DataFrame, later: pd.DataFrame, waves: tr.Waves) -> pd.DataFrame:
        if len(past) == 0:
            return pd.DataFrame(columns=schema.names)
        m = tr.fit(_ds(past), past["y"].to_numpy(float), _regs(past, spec), spec, waves=waves)
        return pd.DataFrame([{**{k: later[k].iloc[0] for k in keys}, **model_record(m)}], columns=schema.names)

    ahead = origins.select(*keys, F.col(keys[-1]).alias("ds"))
    return _by_origin(run, schema, series, ahead, keys, spec.regressor_names, parts)


def forecast_folds(series: DataFrame, folds: DataFrame, keys: list[str], horizon: int,
                   configs: list[tuple[int, tr.TrendSpec]], intervals: bool = False, parts: int = 4) -> DataFrame:
    """Forecast the ``horizon`` days after each cutoff from the days up to it, with every configuration.

    ``series`` has ``keys``, ``ds``, ``y`` and regressors, ``folds`` has ``keys``
    and ``cutoff``.  A series' folds are dealt to ``parts`` tasks.  Each gets
    the series once and cuts its folds from it, so what is shipped doesn't grow
    with the number of folds or configurations.  Returns keys, cutoff,
    config_id, ds, lead, y and the forecast; a fold that can't be fitted has
    null forecasts.
    """
    regs = sorted({r for _, s in configs for r in s.regressor_names})
    schema = T.StructType(_key_fields(series, keys) + [
        folds.schema["cutoff"], T.StructField("config_id", T.IntegerType()), series.schema["ds"],
        T.StructField("lead", T.IntegerType()), T.StructField("y", T.DoubleType()),
        T.StructField("yhat_lower", T.DoubleType()), T.StructField("yhat", T.DoubleType()),
        T.StructField("yhat_upper", T.DoubleType())])

    specs = [spec for _, spec in configs]
    columns = [[regs.index(r) for r in spec.regressor_names] for spec in specs]

    def run(rows: pd.DataFrame, cuts: pd.DataFrame) -> pd.DataFrame:
        rows, out = rows.sort_values("ds", kind="stable"), []
        ds, y, x = _ds(rows), rows["y"].to_numpy(float), rows[regs].to_numpy(dtype=float, na_value=np.nan)
        days, known, waves = ds.astype("datetime64[D]"), rows["y"].notna().to_numpy(), tr.Waves(ds)
        for cutoff in sorted(cuts["cutoff"]) if len(rows) else []:
            lead = (days - np.datetime64(cutoff, "D")).astype(int)
            past, ahead = np.flatnonzero((lead <= 0) & known), np.flatnonzero((lead > 0) & (lead <= horizon))
            if len(ahead) == 0:
                continue
            models = tr.fit_each(ds[past], y[past], [x[np.ix_(past, c)] for c in columns], specs, waves=waves.of(past))
            for (cid, spec), m, c in zip(configs, models, columns):
                r = x[np.ix_(ahead, c)]
                yhat = lo = hi = np.full(len(ahead), np.nan)
                if m.status == "ok":
                    yhat = tr.predict(m, ds[ahead], r)
                    if intervals:
                        seed = tr.seed_of(*(rows[k].iloc[0] for k in keys), cutoff, cid)
                        lo, hi = tr.intervals(m, ds[ahead], r, seed, spec.interval_width, spec.samples)
                        lo, hi = np.minimum(lo, yhat), np.maximum(hi, yhat)
                out.append((cutoff, cid, ahead, lead[ahead], lo, yhat, hi))
        if not out:
            return pd.DataFrame(columns=schema.names)
        cutoffs, ids, ahead, leads, lo, yhat, hi = zip(*out)
        sizes = [len(a) for a in ahead]
        found = rows[[*keys, "ds", "y"]].iloc[np.concatenate(ahead)].reset_index(drop=True)
        found["cutoff"] = [c for c, n in zip(cutoffs, sizes) for _ in range(n)]
        found["config_id"], found["lead"] = np.repeat(ids, sizes).astype("int32"), np.concatenate(leads).astype("int32")
        found["yhat_lower"], found["yhat"], found["yhat_upper"] = (np.concatenate(v) for v in (lo, yhat, hi))
        return found[schema.names]

    # Aliased, as folds are often made from the series itself.
    dealt = folds.select(*(F.col(k).alias(k) for k in keys), "cutoff", F.pmod(F.xxhash64("cutoff"), F.lit(parts)).cast("int").alias("_part"))
    each = series.select(*keys, "ds", "y", *regs, F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("_part"))
    by = [*keys, "_part"]
    return (spread(each, by).groupBy(*by).cogroup(spread(dealt, by).groupBy(*by)).applyInPandas(run, schema))


def components_table(models: DataFrame, future: DataFrame, keys: list[str],
                     regressors: list[str]) -> DataFrame:
    """Per-row components of stored models on ``future`` rows, in long form.

    ``models`` is a model table keyed by ``keys``; ``future`` has ``keys``,
    ``ds`` and the regressor columns.  Models and rows meet by a cogroup on
    the keys, so a model is shipped with its own rows only.
    """
    schema = T.StructType(_key_fields(future, keys) + [
        future.schema["ds"], T.StructField("component", T.StringType()),
        T.StructField("value", T.DoubleType())])
    spec = tr.TrendSpec(regressors=tuple(tr.Regressor(r) for r in regressors))

    def run(mp: pd.DataFrame, fp: pd.DataFrame) -> pd.DataFrame:
        if len(mp) == 0 or len(fp) == 0 or mp["status"].iloc[0] != "ok":
            return pd.DataFrame(columns=schema.names)
        m = model_from_record(mp.iloc[0])
        fp = fp.sort_values("ds", kind="stable")
        comp = tr.components(m, _ds(fp), _regs(fp, spec))
        comp.pop("yhat")
        parts = []
        for name, vals in comp.items():
            o = fp[[*keys, "ds"]].copy()
            o["component"] = name
            o["value"] = np.broadcast_to(np.asarray(vals, float), (len(fp),))
            parts.append(o)
        return pd.concat(parts, ignore_index=True)[schema.names]

    fcols = [*keys, "ds", *regressors]
    return (spread(models, keys).groupBy(*keys)
            .cogroup(spread(future.select(*fcols), keys).groupBy(*keys))
            .applyInPandas(run, schema))
