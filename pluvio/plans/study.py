"""The rain-prediction study: experiment specs, the runner and its reports.

An experiment is ``(model, feature set, target)`` with model parameters.
Instead of one pasted block per experiment, the runner takes a list of specs:

* logistic specs are fitted all at once by
  :func:`pluvio.operators.logistic.fit_grouped_logistic` over a long table
  with one row per (clean row, spec), generated on the fly from the cached
  modelling table;
* tree and forest specs are fitted with MLlib, one fit per spec;
* every spec is scored on the same keyed holdout and reduced to confusion
  counts with one grouped aggregation.

Spec lists are configuration (tens of rows) and are read to the driver to
build the plan; data rows never are.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.operators.logistic import fit_grouped_logistic, score_grouped_logistic
from pluvio.operators.metrics import confusion_counts, score_row
from pluvio.operators.splits import TEST, TRAIN
from pluvio.operators.trees import score_with, tree_pipeline
from pluvio.sources.clean_csv import FEATURE_COLUMNS, LABEL_COLUMNS

# The study's feature sets in report order: all five features, then each alone.
FEATURE_SETS = (
    (1, "all", FEATURE_COLUMNS),
    (2, "wind_gust", ("wind_gust",)),
    (3, "cloud", ("cloud",)),
    (4, "pressure", ("pressure",)),
    (5, "humidity", ("humidity",)),
    (6, "temp", ("temp",)),
)

# Fits of trees and forests that run at the same time.
FITS_AT_ONCE = 4

# The study's three model families in report order.
MODELS = ((1, "logistic"), (2, "tree"), (3, "forest"))


@dataclass(frozen=True)
class Spec:
    """One experiment: a model family on a feature set for a target."""

    spec_id: int
    model: str
    feature_set: str
    columns: tuple
    target: str
    max_depth: int | None = None
    num_trees: int | None = None
    seed: int = 200
    train_fraction: float = 0.8
    report_confusion: bool = False


def feature_set_columns(feature_sets: DataFrame | None = None) -> dict:
    """``feature_set -> columns`` from a feature-set table, or the study's defaults."""
    if feature_sets is None:
        return {name: tuple(cols) for _, name, cols in FEATURE_SETS}
    rows = feature_sets.select("feature_set", "columns").collect()
    return {r["feature_set"]: tuple(r["columns"]) for r in rows}


def feature_set_order(feature_sets: DataFrame | None = None) -> list:
    """``[(position, feature_set)]`` in report order."""
    if feature_sets is None:
        return [(p, n) for p, n, _ in FEATURE_SETS]
    rows = feature_sets.select("position", "feature_set").collect()
    return sorted((int(r["position"]), r["feature_set"]) for r in rows)


def default_specs() -> list:
    """The study's 16 experiments: 12 logistic, then tree and forest on humidity and all."""
    columns = feature_set_columns()
    specs = [
        Spec(1, "logistic", "all", columns["all"], "rain_today", report_confusion=True),
        Spec(2, "logistic", "all", columns["all"], "rain_tomorrow", report_confusion=True),
    ]
    next_id = 3
    for target in LABEL_COLUMNS:
        for _, name, cols in FEATURE_SETS[1:]:
            specs.append(Spec(next_id, "logistic", name, cols, target))
            next_id += 1
    for model, depth, trees in (("tree", 3, None), ("forest", 5, 20)):
        for name in ("humidity", "all"):
            specs.append(Spec(next_id, model, name, columns[name], "rain_tomorrow", depth, trees))
            next_id += 1
    return specs


def load_specs(experiment_specs: DataFrame, feature_sets: DataFrame | None = None) -> list:
    """Specs from an experiment table joined (on the driver) with feature-set columns."""
    columns = feature_set_columns(feature_sets)
    rows = experiment_specs.collect()
    specs = []
    for r in sorted(rows, key=lambda r: r["spec_id"]):
        d = r.asDict()
        specs.append(
            Spec(
                spec_id=int(d["spec_id"]),
                model=d["model"],
                feature_set=d["feature_set"],
                columns=columns[d["feature_set"]],
                target=d["target"],
                max_depth=None if d.get("max_depth") is None else int(d["max_depth"]),
                num_trees=None if d.get("num_trees") is None else int(d["num_trees"]),
                seed=200 if d.get("seed") is None else int(d["seed"]),
                train_fraction=0.8 if d.get("train_fraction") is None else float(d["train_fraction"]),
                report_confusion=bool(d.get("report_confusion")),
            )
        )
    return specs


def common_split(specs) -> tuple[int, float]:
    """Seed and training share of the one holdout that all specs are scored on; specs that differ are refused."""
    chosen = {(s.seed, s.train_fraction) for s in specs} or {(Spec.seed, Spec.train_fraction)}
    if len(chosen) > 1:
        raise ValueError(f"experiments ask for different splits (seed, training share): {sorted(chosen)}")
    return chosen.pop()


def spec_table(spark: SparkSession, specs) -> DataFrame:
    """Spec metadata as a small DataFrame: spec_id, model, target, feature_set."""
    return spark.createDataFrame(
        [(s.spec_id, s.model, s.target, s.feature_set) for s in specs],
        "spec_id bigint, model string, target string, feature_set string",
    )


def usable_for(spec) -> "F.Column":
    """True for rows a spec can use: target 0.0 or 1.0, no feature null or NaN."""
    return _usable(spec.columns, spec.target)


def _usable(columns, target: str):
    ok = F.col(target).isin(0.0, 1.0)
    for c in columns:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return F.coalesce(ok, F.lit(False))


def experiment_rows(base: DataFrame, specs, dim: int, keys=("row_id",), group_cols=()) -> DataFrame:
    """One row per (base row, spec) where the row is usable for the spec.

    Columns: ``keys``, ``group_cols``, ``split``, ``spec_id``, ``label`` and
    ``features`` (the spec's columns in order, padded to ``dim`` with zeros).
    A row is usable when the spec's target is 0.0 or 1.0 and none of its
    features is null or NaN.
    """
    entries = []
    for s in specs:
        feats = [F.col(c).cast("double") for c in s.columns] + [F.lit(0.0)] * (dim - len(s.columns))
        entries.append(
            F.struct(
                F.lit(s.spec_id).cast("bigint").alias("spec_id"),
                F.col(s.target).cast("double").alias("label"),
                F.array(*feats).alias("features"),
                _usable(s.columns, s.target).alias("_ok"),
            )
        )
    long = base.select(*keys, *group_cols, "split", F.inline(F.array(*entries)))
    return long.filter(F.col("_ok")).drop("_ok")


@dataclass
class LogisticRun:
    """Fitted logistic models and scored holdout rows of one run of specs."""

    models: DataFrame
    scored: DataFrame
    dim: int


def spread(base: DataFrame, keys) -> DataFrame:
    """The table in at least as many partitions as the cluster has cores, whatever the scan gave.

    A file may be read as one partition; every step of a fit would then run on one core.
    """
    spark = base.sparkSession
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return base.repartition(partitions, *keys)


def training_rows(base: DataFrame, specs, dim: int, keys=("row_id",), group_cols=()) -> DataFrame:
    """spec_id, ``group_cols``, features, label and weight of the training rows of every spec.

    A single feature has few distinct readings, so its rows are counted by reading and
    label: the fits then go through these counts, however many rows there are.
    """
    train = base.filter(F.col("split") == TRAIN)
    columns = ["spec_id", *group_cols, "features", "label"]
    counted = [s for s in specs if len(s.columns) == 1]
    whole = [s for s in specs if len(s.columns) > 1]
    parts = []
    if whole:
        rows = experiment_rows(train, whole, dim, keys, group_cols)
        parts.append(rows.select(*columns, F.lit(1).cast("bigint").alias("weight")))
    if counted:
        rows = experiment_rows(train, counted, dim, keys, group_cols)
        parts.append(rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("weight")))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def fit_logistic(base: DataFrame, specs, keys=("row_id",), group_cols=(), groups_from_data: bool = False) -> DataFrame:
    """One model per logistic spec (and group), fitted together on the train side of ``base``.

    The rows that the fits read again and again are made once and kept in memory.
    """
    dim = max(len(s.columns) for s in specs)
    rows = training_rows(base if base.is_cached else spread(base, keys), specs, dim, keys, group_cols)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return fit_grouped_logistic(
            rows, ["spec_id", *group_cols], dim, weight="weight", groups_from_data=groups_from_data
        )
    finally:
        rows.unpersist()


def run_logistic(base: DataFrame, specs, keys=("row_id",), group_cols=()) -> LogisticRun:
    """Fit every logistic spec on the train side together and score the test side.

    ``group_cols`` fit a separate model per value (e.g. per station) within
    each spec. ``base`` should be persisted by the caller when reused.
    """
    specs = [s for s in specs if s.model == "logistic"]
    dim = max((len(s.columns) for s in specs), default=1)
    models = fit_logistic(base, specs, keys, group_cols, groups_from_data=bool(group_cols))
    rows = experiment_rows(base.filter(F.col("split") == TEST), specs, dim, keys, group_cols)
    scored = score_grouped_logistic(rows, models, ["spec_id", *group_cols], dim)
    return LogisticRun(models=models, scored=scored, dim=dim)


def side_by_side(spark: SparkSession, tasks) -> list:
    """Results of functions that each run Spark jobs, called at the same time, in their order.

    Small fits leave most cores idle between their jobs; run together they fill the
    gaps. Each gets a pool of its own, which shares the cluster evenly where the session
    uses the fair scheduler.
    """
    context = spark.sparkContext

    def in_pool(numbered):
        number, task = numbered
        context.setLocalProperty("spark.scheduler.pool", f"fit-{number}")
        return task()

    with ThreadPoolExecutor(max_workers=max(1, min(len(tasks), FITS_AT_ONCE))) as threads:
        futures = [threads.submit(inheritable_thread_target(spark)(in_pool), item) for item in enumerate(tasks)]
        return [future.result() for future in futures]


def fit_trees(base: DataFrame, specs) -> list:
    """``(spec, fitted pipeline)`` of each tree or forest spec, fitted side by side with MLlib."""
    specs = [s for s in specs if s.model in ("tree", "forest")]

    def fit(s: Spec):
        usable = base.filter(_usable(s.columns, s.target) & (F.col("split") == TRAIN))
        rows = usable.select(*s.columns, F.col(s.target).cast("double").alias("label"))
        return tree_pipeline(s.columns, s.model, "label", s.max_depth, s.num_trees, s.seed).fit(rows)

    return list(zip(specs, side_by_side(base.sparkSession, [partial(fit, s) for s in specs])))


def run_trees(base: DataFrame, specs, keys=("row_id",)) -> DataFrame | None:
    """Fit each tree or forest spec and score its test rows.

    Returns ``spec_id``, ``keys``, ``label``, ``p_rain``, ``prediction``, or None without such a spec.
    """
    parts = []
    for s, fitted in fit_trees(base, specs):
        usable = base.filter(_usable(s.columns, s.target) & (F.col("split") == TEST))
        rows = usable.select(*keys, *s.columns, F.col(s.target).cast("double").alias("label"))
        scored = score_with(fitted, rows, [*keys, "label"])
        parts.append(scored.select(F.lit(s.spec_id).cast("bigint").alias("spec_id"), *scored.columns))
    return reduce(DataFrame.unionByName, parts) if parts else None


def score_table(scored: DataFrame, spark: SparkSession, specs, group_cols=()) -> DataFrame:
    """Per spec (and group): model, target, feature_set, n_test, tn, fp, fn, tp, no-rain f1."""
    counts = confusion_counts(scored, ["spec_id", *group_cols])
    rows = score_row(counts, ["spec_id", *group_cols])
    meta = F.broadcast(spec_table(spark, specs))
    return rows.join(meta, "spec_id").select(
        "spec_id", "model", "target", "feature_set", *group_cols, "n_test", "tn", "fp", "fn", "tp", "f1"
    )


def run_specs(spark: SparkSession, base: DataFrame, specs, keys=("row_id",)) -> DataFrame:
    """Scores of every spec (logistic, tree, forest) on one cached split, materialized.

    ``base`` holds ``keys``, ``split``, the feature and label columns. It is
    persisted for the fits and released afterwards; the small score table is
    checkpointed first so later reports do not rescan the source.
    """
    cached = spread(base, keys).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parts = []
        if any(s.model == "logistic" for s in specs):
            run = run_logistic(cached, specs, keys)
            parts.append(run.scored.select("spec_id", *keys, "label", "p_rain", "prediction"))
        trees = run_trees(cached, specs, keys)
        if trees is not None:
            parts.append(trees)
        scored = parts[0]
        for p in parts[1:]:
            scored = scored.unionByName(p)
        return score_table(scored, spark, specs).checkpoint(eager=True)
    finally:
        cached.unpersist()


def feature_comparison(scores: DataFrame, order, keys=()) -> DataFrame:
    """Logistic no-rain F1 per feature set for today and tomorrow, in report order.

    ``order`` is ``[(position, feature_set)]``; one row per feature set (per
    ``keys`` group), null where a spec is missing.
    """
    rows = [
        (position, name, {
            "f1_today": ("logistic", name, "rain_today"),
            "f1_tomorrow": ("logistic", name, "rain_tomorrow"),
        })
        for position, name in order
    ]
    return _report(scores, "feature_set", rows, keys)


def model_comparison(scores: DataFrame, keys=(), target: str = "rain_tomorrow",
                     sets=("humidity", "all")) -> DataFrame:
    """Per model family: no-rain F1 on humidity alone and on all features, for one target."""
    rows = [(position, model, {f"f1_{s}": (model, s, target) for s in sets}) for position, model in MODELS]
    return _report(scores, "model", rows, keys)


def _report(scores: DataFrame, name_column: str, rows, keys) -> DataFrame:
    """A fixed list of rows per ``keys`` group, each cell the F1 of one (model, feature set, target).

    All cells are computed in one aggregation, so the scored rows are read once.
    """
    cells = {}
    for position, _, values in rows:
        for column, (model, feature_set, target) in values.items():
            here = (F.col("model") == model) & (F.col("feature_set") == feature_set) & (F.col("target") == target)
            cells[f"{column}_{position}"] = F.max(F.when(here, F.col("f1")))
    wide = scores.groupBy(*keys).agg(*[value.alias(name) for name, value in cells.items()])
    entries = [
        F.struct(
            F.lit(position).cast("int").alias("position"),
            F.lit(name).alias(name_column),
            *[F.col(f"{column}_{position}").alias(column) for column in values],
        )
        for position, name, values in rows
    ]
    return wide.select(*keys, F.inline(F.array(*entries)))


def shortlist(comparison: DataFrame, k: int = 2, keys=()) -> DataFrame:
    """The ``k`` feature sets with the best tomorrow score, ties to the smaller position.

    Windows are per ``keys`` group over at most one row per feature set.
    """
    from pyspark.sql import Window

    scored = comparison.filter(F.col("f1_tomorrow").isNotNull())
    order = Window.partitionBy(*keys).orderBy(F.desc("f1_tomorrow"), F.asc("position"))
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.filter(F.col("rank") <= k).select(
        *keys, "rank", "position", "feature_set", F.col("f1_tomorrow").alias("f1")
    )
