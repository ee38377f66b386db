"""Many logistic regressions fitted together, one aggregation per Newton step.

The study fits one unpenalized logistic model (with intercept) per
experiment, and some reports fit one per station. Fitting them one after
another repeats a full iterative solve per model. Here all models advance
together: each Newton step is a single ``groupBy(model key)`` aggregation of
the loss, gradient and Hessian over the training rows, which Spark
pre-aggregates in every task, so a step costs one pass over the data whatever
the number of models and however skewed they are.

Models that come from configuration (experiments, folds, years) are solved on
the driver, which sends their coefficients along with the tasks.
Models of groups found in the data (stations) can be any number: these are
solved in tasks, and their table is checkpointed after every step.

Most of the way is gone on samples: each model is first fitted to some thousand of its
rows, in tasks, and the steps over all rows start from there. They decide alone when a
model has settled, so the samples change how many steps it takes, not the result.

A step that makes the fit worse is taken back by half until it doesn't. Features
are standardized per model internally for conditioning; the returned
coefficients are on the original units. A model whose training rows hold one
class only has no finite optimum and predicts that class.
"""

from __future__ import annotations

import logging
import sys
import time

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.plans.shared import BROADCAST_ROW_LIMIT

# The Python functions below run on executors. Shipping them by value lets
# jobs run without installing this package on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOG = logging.getLogger(__name__)

SINGLE_CLASS = "single_class"
CONVERGED = "converged"
NOT_CONVERGED = "not_converged"

# Largest Newton step allowed per coefficient (standardized units); it only
# binds when a model's classes are (nearly) separable.
MAX_STEP = 20.0

# A loss may grow by this share before a step counts as worse (rounding of sums).
ROUNDING = 1e-9

# A model has settled once a step promises to lower the loss by less than this per row.
# Where a rule separates (some of) the classes, the coefficients would grow for ever.
LEAST_GAIN = 1e-9

# Rows of a model that the steps over its sample use, about, and coefficients (standardized
# units) up to which the result is taken: beyond them the sample's classes are separable.
SAMPLE_ROWS = 5000
LARGEST_START = 10.0

# Steps over all rows between two writes of the table of models, where models are solved in tasks.
STEPS_PER_CHECKPOINT = 2


def _pairs(m: int):
    return [(i, j) for i in range(m) for j in range(i, m)]


def newton_step(sd, g, h, m: int):
    """The Newton step from gradient ``g`` and upper-triangle Hessian ``h``.

    Features with zero spread are held at 0.
    """
    hess = np.zeros((m, m))
    for (i, j), v in zip(_pairs(m), h):
        hess[i, j] = hess[j, i] = v
    grad = np.array(g, dtype=float)
    for k, s in enumerate(sd, start=1):
        if not s > 0:
            hess[k, :] = 0.0
            hess[:, k] = 0.0
            hess[k, k] = 1.0
            grad[k] = 0.0
    try:
        delta = np.linalg.solve(hess, grad)
    except np.linalg.LinAlgError:
        delta = np.linalg.lstsq(hess, grad, rcond=None)[0]
    largest = float(np.max(np.abs(delta))) if delta.size else 0.0
    return delta * (MAX_STEP / largest) if largest > MAX_STEP else delta


def advance(model: dict, loss: float, g, h, m: int) -> dict:
    """What changes in a model, given the loss and its derivatives at its coefficients.

    ``move`` is the step that led there. If it made the loss worse, half of it is taken back.
    """
    move, settled = np.asarray(model["move"], dtype=float), False
    if model["loss"] is not None and not loss <= model["loss"] * (1 + ROUNDING):
        loss, move, change = model["loss"], move / 2, -move / 2
    else:
        move = change = newton_step(model["sd"], g, h, m)
        settled = float(np.dot(g, move)) / 2 < LEAST_GAIN * model["n_train"]
    beta = np.asarray(model["beta"], dtype=float) + change
    step = 0.0 if settled else float(np.max(np.abs(move)))
    return {"beta": beta.tolist(), "move": move.tolist(), "loss": float(loss), "step": step}


def standardized(x, mu, sd):
    """A leading one and the scaled features of each row; features without spread are 0."""
    mu, sd = np.asarray(mu, float), np.asarray(sd, float)
    return np.column_stack([np.ones(len(x)), np.where(sd > 0, (x - mu) / np.where(sd > 0, sd, 1.0), 0.0)])


def derivatives(u, y, w, beta) -> np.ndarray:
    """The loss of rows at some coefficients, then its gradient and the upper triangle of its Hessian."""
    eta = u @ np.asarray(beta, float)
    p = np.exp(-np.logaddexp(0.0, -eta))
    hess = u.T @ (u * (w * p * (1 - p))[:, None])
    loss = np.sum(w * (np.logaddexp(0.0, eta) - y * eta))
    return np.concatenate([[loss], u.T @ (w * (y - p)), hess[np.triu_indices(u.shape[1])]])


def fit_sample(x, y, w, mu, sd) -> list | None:
    """Coefficients (standardized units) fitted to a few rows with weights, or None where they aren't usable."""
    n, rain = float(np.sum(w)), float(np.sum(w * y))
    if not 0 < rain < n:
        return None
    u, m = standardized(x, mu, sd), x.shape[1] + 1
    model = {"beta": [np.log(rain / (n - rain)), *[0.0] * (m - 1)], "move": [0.0] * m, "loss": None, "sd": sd, "n_train": n}
    for _ in range(25):
        sums = derivatives(u, y, w, model["beta"])
        model.update(advance(model, sums[0], sums[1 : m + 1], sums[m + 1 :], m))
        if model["step"] < 1e-3:
            return model["beta"] if np.max(np.abs(model["beta"])) <= LARGEST_START else None
    return None


def _sample_starts(data: DataFrame, start: DataFrame, keys, groups: int) -> DataFrame:
    """``keys`` and ``_start``: for each model the coefficients fitted to its sample, if they are usable.

    A row belongs to the sample by a hash of its values, with the share that gives
    about SAMPLE_ROWS rows of its model.
    """
    wanted = start.filter(F.col("status") != SINGLE_CLASS).select(*keys, "mu", "sd", (F.lit(SAMPLE_ROWS) / F.col("_rows")).alias("_share"))
    drawn = F.pmod(F.xxhash64("_x", "_y"), F.lit(1 << 20)) < F.col("_share") * (1 << 20)
    sample = data.join(_maybe_broadcast(wanted, groups), keys).filter(drawn)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        x, y, w = np.array(pdf["_x"].tolist(), float), pdf["_y"].to_numpy(), pdf["_w"].to_numpy()
        out = pdf[keys].head(1).copy()
        out["_start"] = [fit_sample(x, y, w, pdf["mu"].iloc[0], pdf["sd"].iloc[0])]
        return out

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in start.schema.fields if f.name in keys)
    return sample.groupBy(*keys).applyInPandas(fit, f"{schema}, _start array<double>")


def _advance_all(batches, m: int):
    """:func:`advance` for every row of a table of models joined with their sums."""
    for pdf in batches:
        rows = []
        for row in pdf.to_dict("records"):
            loss, g, h = (row.pop(c) for c in ("_loss", "_g", "_h"))
            row["loss"] = None if row["loss"] != row["loss"] else row["loss"]
            rows.append(row | ({"step": 0.0} if g is None else advance(row, loss, g, h, m)))
        yield pd.DataFrame(rows, columns=[c for c in pdf.columns if c not in ("_loss", "_g", "_h")])


def _maybe_broadcast(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROW_LIMIT else df


def _model_rows(batch: pa.RecordBatch, keys):
    """The rows of each model in an Arrow batch, as positions."""
    codes = np.zeros(batch.num_rows, np.int64)
    for key in keys:
        values = batch.column(key).dictionary_encode(null_encoding="encode")
        codes = np.unique(codes * len(values.dictionary) + values.indices.to_numpy(), return_inverse=True)[1]
    order = np.argsort(codes, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(codes[order])) + 1)


def _step_sums(data: DataFrame, keys, dim: int):
    """A function from the current coefficients to the loss and its derivatives, summed for each model.

    Each task adds up its rows with matrix products, a batch at a time, and only these
    sums are shuffled. The coefficients come as a table that is joined to the rows
    (broadcast when small), or as a dict by model key that is sent along with the task.
    """
    m = dim + 1
    n_sums = 1 + m + len(_pairs(m))
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data.schema.fields if f.name in keys)

    def add_up(models: dict | None):
        def sums(batches):
            for batch in batches:
                firsts, found = [], []
                x = batch.column("_x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, dim)
                y, w = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("_y", "_w"))
                for rows in _model_rows(batch, keys) if batch.num_rows else []:
                    first = int(rows[0])
                    if models is None:
                        model = {c: batch.column(c)[first].as_py() for c in ("mu", "sd", "beta")}
                    else:
                        model = models.get(tuple(batch.column(k)[first].as_py() for k in keys))
                    if model:
                        firsts.append(first)
                        u = standardized(x[rows], model["mu"], model["sd"])
                        found.append(derivatives(u, y[rows], w[rows], model["beta"]))
                columns = [batch.column(k).take(pa.array(firsts, pa.int64())) for k in keys]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.list_(pa.float64()))], [*keys, "_sums"])

        return sums

    def sums(coef, broadcast: bool = False) -> DataFrame:
        if isinstance(coef, dict):
            wanted = {k: {c: r[c] for c in ("mu", "sd", "beta")} for k, r in coef.items() if r["status"] != SINGLE_CLASS}
            rows, models = data, wanted
        else:
            current = coef.filter(F.col("status") != SINGLE_CLASS).select(*keys, "mu", "sd", "beta")
            rows, models = data.join(F.broadcast(current) if broadcast else current, keys), None
        parts = rows.mapInArrow(add_up(models), f"{types}, _sums array<double>")
        total = [F.sum(F.col("_sums")[i]) for i in range(n_sums)]
        return parts.groupBy(*keys).agg(
            total[0].alias("_loss"), F.array(*total[1 : m + 1]).alias("_g"), F.array(*total[m + 1 :]).alias("_h")
        )

    return sums


def _iterate_on_driver(spark, rows, schema, step_sums, keys, m: int, max_iter: int, tol: float) -> DataFrame:
    """Newton steps with one aggregation job each; the small coefficient table lives on the driver."""
    state = {tuple(r[k] for k in keys): r.asDict() for r in rows}
    for iteration in range(1, max_iter + 1):
        started = time.time()
        largest = 0.0
        for r in step_sums(state).collect():
            model = state[tuple(r[k] for k in keys)]
            model.update(advance(model, r["_loss"], r["_g"], r["_h"], m))
            largest = max(largest, model["step"])
        LOG.info("newton step %d: largest change %s (%.2fs)", iteration, largest, time.time() - started)
        if largest < tol:
            break
    return spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in state.values()], schema)


def _iterate_distributed(coef: DataFrame, step_sums, keys, m: int, groups: int, max_iter: int,
                         tol: float) -> DataFrame:
    """Newton steps for any number of models: the solves run in tasks, the table is checkpointed every few steps."""
    schema = coef.schema
    for iteration in range(STEPS_PER_CHECKPOINT, max_iter + STEPS_PER_CHECKPOINT, STEPS_PER_CHECKPOINT):
        started = time.time()
        for _ in range(STEPS_PER_CHECKPOINT):
            sums = step_sums(coef, groups <= BROADCAST_ROW_LIMIT)
            step_input = coef.join(_maybe_broadcast(sums, groups), keys, "left")
            coef = step_input.mapInPandas(lambda it: _advance_all(it, m), schema)
        coef = coef.checkpoint(eager=True)
        largest = coef.agg(F.max("step")).first()[0]
        LOG.info("newton step %d: largest change %s (%.2fs)", iteration, largest, time.time() - started)
        if largest is None or largest < tol:
            break
    return coef


def fit_grouped_logistic(
    train: DataFrame,
    keys,
    dim: int,
    features: str = "features",
    label: str = "label",
    weight: str | None = None,
    groups_from_data: bool = False,
    max_iter: int = 30,
    tol: float = 1e-6,
) -> DataFrame:
    """Fit one maximum-likelihood logistic model per group of ``keys``.

    ``train`` holds the group keys, ``features`` (array<double> of length
    ``dim``; unused trailing entries may be constant) and ``label`` (0.0 or
    1.0), and may hold ``weight``, the number of equal rows that a row stands for.
    Returns one row per group: ``n_train``, ``n_rain``, ``status``,
    ``intercept``, ``coefficients`` (array<double>, original units) and
    ``constant_class`` (the class predicted by single-class models).
    ``train`` is read once per step, so callers persist what it is made of.
    ``groups_from_data`` tells that the number of groups is not known beforehand.

    Iteration starts from a fit to a sample of each group, or where that isn't usable from
    the log-odds of rain in the training rows. It stops when every standardized coefficient moves by
    less than ``tol``, or when steps no longer lower the loss (``LEAST_GAIN``).
    """
    keys = list(keys)
    m = dim + 1
    data = train.select(
        *keys, F.col(features).alias("_x"), F.col(label).cast("double").alias("_y"),
        (F.col(weight).cast("double") if weight else F.lit(1.0)).alias("_w"),
    )
    x = [F.col("_x")[k] for k in range(dim)]
    w = F.col("_w")
    # Means and spreads only scale the features, so those of distinct rows serve as well.
    stats = data.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(w).cast("bigint").alias("n_train"),
        F.sum(w * F.col("_y")).cast("bigint").alias("n_rain"),
        F.array(*[F.avg(v) for v in x]).alias("mu"),
        F.array(*[F.coalesce(F.stddev_pop(v), F.lit(0.0)) for v in x]).alias("sd"),
    )
    single = (F.col("n_rain") == 0) | (F.col("n_rain") == F.col("n_train"))
    start = stats.select(
        *keys,
        "_rows",
        "n_train",
        "n_rain",
        "mu",
        "sd",
        F.array(
            F.when(single, F.lit(0.0)).otherwise(
                F.log(F.col("n_rain") / (F.col("n_train") - F.col("n_rain")))
            ),
            *[F.lit(0.0)] * dim,
        ).alias("beta"),
        F.array(*[F.lit(0.0)] * m).alias("move"),
        F.lit(None).cast("double").alias("loss"),
        F.lit(None).cast("double").alias("step"),
        F.when(single, F.lit(SINGLE_CLASS)).otherwise(F.lit(NOT_CONVERGED)).alias("status"),
    )
    start = start.checkpoint(eager=True)
    groups = start.count()
    sampled = _sample_starts(data, start, keys, groups)
    columns = [F.coalesce("_start", "beta").alias("beta") if c == "beta" else F.col(c) for c in start.columns if c != "_rows"]
    start = start.join(_maybe_broadcast(sampled, groups), keys, "left").select(*columns)
    step_sums = _step_sums(data, keys, dim)
    if groups_from_data:
        coef = _iterate_distributed(start.checkpoint(eager=True), step_sums, keys, m, groups, max_iter, tol)
    else:
        coef = _iterate_on_driver(data.sparkSession, start.collect(), start.schema, step_sums, keys, m, max_iter, tol)

    sd = F.col("sd")
    beta = F.col("beta")
    slopes = [F.when(sd[k] > 0, beta[k + 1] / sd[k]).otherwise(F.lit(0.0)) for k in range(dim)]
    shift = F.lit(0.0)
    for k in range(dim):
        shift = shift + F.when(sd[k] > 0, beta[k + 1] * F.col("mu")[k] / sd[k]).otherwise(F.lit(0.0))
    single = F.col("status") == SINGLE_CLASS
    models = coef.select(
        *keys,
        "n_train",
        "n_rain",
        F.when(single, F.col("status"))
        .when(F.coalesce(F.col("step"), F.lit(0.0)) < tol, F.lit(CONVERGED))
        .otherwise(F.lit(NOT_CONVERGED))
        .alias("status"),
        F.when(~single, beta[0] - shift).alias("intercept"),
        F.when(~single, F.array(*slopes)).alias("coefficients"),
        F.when(single, F.when(F.col("n_rain") > 0, F.lit(1.0)).otherwise(F.lit(0.0))).alias(
            "constant_class"
        ),
    )
    unfinished = models.where(F.col("status") == NOT_CONVERGED).count()
    if unfinished:
        LOG.warning("%d logistic models had not settled after %d steps", unfinished, max_iter)
    return models


def score_grouped_logistic(
    rows: DataFrame,
    models: DataFrame,
    keys,
    dim: int,
    features: str = "features",
) -> DataFrame:
    """Add ``p_rain`` and ``prediction`` to rows from their group's model.

    Rain is predicted when the fitted probability exceeds 0.5. Rows of a
    single-class model get that class; rows of a group without a model
    (no training rows) are predicted dry with a null probability.
    """
    keys = list(keys)
    model_cols = models.select(*keys, "intercept", "coefficients", "constant_class")
    n_models = model_cols.count()
    joined = rows.join(_maybe_broadcast(model_cols, n_models), keys, "left")
    eta = F.col("intercept")
    for k in range(dim):
        eta = eta + F.col("coefficients")[k] * F.col(features)[k]
    constant = F.col("constant_class")
    scored = joined.withColumn("_eta", eta)
    return scored.select(
        *rows.columns,
        F.when(constant.isNotNull(), constant)
        .otherwise(F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("_eta"))))
        .alias("p_rain"),
        F.when(constant.isNotNull(), constant)
        .when(F.col("_eta") > 0, F.lit(1.0))
        .otherwise(F.lit(0.0))
        .alias("prediction"),
    )


__all__ = ["fit_grouped_logistic", "score_grouped_logistic"]
