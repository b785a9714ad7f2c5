"""Preprocessing fitted on training rows: imputation, scaling, ordinal and target encoding.

Each fit is one aggregation whose result is bounded by the number of columns
or of category values, never by the number of rows: medians and scales are a
few scalars per column, and vocabularies and encodings are small tables that
are joined back (adaptive execution broadcasts them at run time when they are
small). Medians use Spark's exact ``percentile``; its buffer holds one entry
per distinct value, and the panel features it runs on take one value per
category and month, so that buffer stays small however many rows share it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.sources.storage import materialize

MISSING = "missing"


@dataclass
class ScalingState:
    """Medians and standardisation constants fitted on training rows."""

    medians: dict[str, float | None]
    means: dict[str, float] = field(default_factory=dict)
    scales: dict[str, float] = field(default_factory=dict)

    @property
    def kept(self) -> list[str]:
        """Numeric columns with a median; a column that was all NULL leaves the design."""
        return [c for c, m in self.medians.items() if m is not None]

    def imputed(self, column: str) -> Column:
        return F.coalesce(F.col(column).cast("double"), F.lit(self.medians[column]))

    def scaled(self, column: str, value: Column | None = None) -> Column:
        value = self.imputed(column) if value is None else value
        return (value - F.lit(self.means[column])) / F.lit(self.scales[column])


def fit_medians(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: ``column_name`` and the exact median of its non-null values."""
    row = train.agg(*[F.median(F.col(c).cast("double")).alias(c) for c in columns])
    return row.unpivot([], list(columns), "column_name", "median")


def fit_scaling(
    train: DataFrame,
    numeric: Sequence[str],
    extra: dict[str, Column] | None = None,
) -> ScalingState:
    """Fit medians of ``numeric``, then mean and population deviation of the imputed values.

    ``extra`` adds columns (for example date parts) that are scaled but not imputed.
    A deviation of 0 gives a scale of 1. Rows that share all their values are
    counted first, and every statistic weighs the distinct ones by their count.
    """
    extra = extra or {}
    columns = [F.col(c).cast("double").alias(c) for c in numeric] + [v.alias(name) for name, v in extra.items()]
    distinct = train.select(*columns).groupBy(*numeric, *extra).agg(F.count(F.lit(1)).alias("_rows"))
    distinct, n = materialize(distinct), F.col("_rows")
    med_row = distinct.agg(*[F.percentile(F.col(c), 0.5, n).alias(c) for c in numeric]).first()
    state = ScalingState(medians={c: med_row[c] for c in numeric})
    values = {c: state.imputed(c) for c in state.kept}
    values.update({name: F.col(name) for name in extra})

    def weighted(v: Column) -> Column:
        return F.sum(v * n) / F.sum(F.when(v.isNotNull(), n))

    row = distinct.agg(
        *(weighted(v).alias(f"m_{name}") for name, v in values.items()),
        *((F.min(v) < F.max(v)).alias(f"varies_{name}") for name, v in values.items()),
    ).first()
    state.means = {name: row[f"m_{name}"] for name in values}
    squares = {name: (v - F.lit(state.means[name])) ** 2 for name, v in values.items()}
    spread = distinct.agg(*(F.sqrt(weighted(square)).alias(name) for name, square in squares.items())).first()
    state.scales = {name: spread[name] if row[f"varies_{name}"] and spread[name] else 1.0 for name in values}
    return state


def scaling_table(state: ScalingState, spark) -> DataFrame:
    """The fitted constants as a table: column_name, mean, scale."""
    rows = [(c, float(state.means[c]), float(state.scales[c])) for c in state.means]
    return spark.createDataFrame(rows, "column_name string, mean double, scale double")


def fit_ordinal(train: DataFrame, columns: Sequence[str], missing: str = MISSING) -> DataFrame:
    """Vocabulary per column: distinct values (NULL as ``missing``) numbered 0..k−1 in code-point order."""
    values = train.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c).cast("string"), F.lit(missing)).alias("value"))
                    for c in columns
                ]
            )
        ).alias("v")
    ).select("v.*").distinct()
    order = Window.partitionBy("column_name").orderBy("value")
    return values.select("column_name", "value", (F.row_number().over(order) - 1).cast("int").alias("code"))


def apply_ordinal(df: DataFrame, vocab: DataFrame, columns: Sequence[str], missing: str = MISSING, suffix: str = "_code") -> DataFrame:
    """Adds ``<column><suffix>`` per column: its vocabulary code, −1 for an unseen value."""
    out = df
    for c in columns:
        v = vocab.where(F.col("column_name") == c).select(
            F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_c_{c}")
        )
        key = F.coalesce(F.col(c).cast("string"), F.lit(missing))
        out = out.join(v, key == F.col(f"_v_{c}"), "left")
        out = out.withColumn(f"{c}{suffix}", F.coalesce(F.col(f"_c_{c}"), F.lit(-1))).drop(f"_v_{c}", f"_c_{c}")
    return out


def _encoding(n: Column, mean_c: Column, var_c: Column, m: Column, v: Column) -> Column:
    den = n * v + var_c
    lam = F.try_divide(n * v, den)
    return F.when(den == 0, m).otherwise(lam * mean_c + (F.lit(1.0) - lam) * m)


def fit_target_encoding(train: DataFrame, columns: Sequence[str], target: str = "amount") -> tuple[DataFrame, float | None]:
    """Shrunken target means per code value (NULL is a value) and the global mean.

    ``λ = n_c·v / (n_c·v + v_c)`` on population variances; the encoding is
    ``λ·mean_c + (1−λ)·m``, or ``m`` when the denominator is 0.
    """
    rows = train.where(F.col(target).isNotNull())
    glob = rows.agg(F.avg(target).alias("m"), F.var_pop(target).alias("v")).first()
    m, v = glob["m"], glob["v"]
    entries = rows.select(
        F.col(target).alias("_y"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("code")) for c in columns])).alias("e"),
    ).select("e.*", "_y")
    stats = entries.groupBy("column_name", "code").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("_y").alias("mean_amount"), F.var_pop("_y").alias("_var")
    )
    enc = _encoding(F.col("rows"), F.col("mean_amount"), F.col("_var"), F.lit(m), F.lit(v))
    return stats.select("column_name", "code", "rows", "mean_amount", enc.alias("encoding")), m


def apply_target_encoding(
    df: DataFrame, table: DataFrame, columns: Sequence[str], global_mean: float | None, suffix: str = "_te"
) -> DataFrame:
    """Adds ``<column><suffix>``: the code's encoding, the global mean for an unseen code."""
    out = df
    for c in columns:
        t = table.where(F.col("column_name") == c).select(F.col("code").alias(f"_k_{c}"), F.col("encoding").alias(f"_e_{c}"))
        out = out.join(t, F.col(c).cast("long").eqNullSafe(F.col(f"_k_{c}")), "left")
        out = out.withColumn(f"{c}{suffix}", F.coalesce(F.col(f"_e_{c}"), F.lit(global_mean))).drop(f"_k_{c}", f"_e_{c}")
    return out


def hash_fold(key: Column, folds: int, seed: int = 0) -> Column:
    """Deterministic fold 0..folds−1 from the first eight hex digits of md5(seed:key)."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % F.lit(folds)).cast("int")


def cross_fit_target_encoding(
    train: DataFrame,
    columns: Sequence[str],
    target: str = "amount",
    *,
    folds: int = 5,
    seed: int = 0,
    fold_key: str = "contract_id",
    suffix: str = "_te",
) -> DataFrame:
    """Encode each training row from the other folds only, so it never sees its own target.

    Rows are assigned to folds by a seeded hash of ``fold_key`` (all versions and
    copies of a contract share a fold). Moments are computed per (code, fold)
    and merged over the other folds as centred moments; the merge runs on a
    table of codes × folds, not on rows. Adds ``fold`` and one column per code.
    """
    rows = train.withColumn("fold", hash_fold(F.col(fold_key), folds, seed))
    labelled = rows.where(F.col(target).isNotNull())
    others = F.filter(F.sequence(F.lit(0), F.lit(folds - 1)), lambda x: x != F.col("fold"))

    def merged(moments: DataFrame, keys: list[str]) -> DataFrame:
        spread = moments.withColumn("target_fold", F.explode(others))
        n = F.sum("_n")
        mean = F.sum(F.col("_n") * F.col("_mean")) / n
        first = spread.groupBy(*keys, "target_fold").agg(n.alias("n"), mean.alias("mean"))
        joined = spread.join(first, [*keys, "target_fold"])
        m2 = F.sum(F.col("_m2") + F.col("_n") * (F.col("_mean") - F.col("mean")) ** 2)
        return joined.groupBy(*keys, "target_fold", "n", "mean").agg(m2.alias("m2")).withColumn(
            "var", F.col("m2") / F.col("n")
        )

    glob = merged(
        labelled.groupBy("fold").agg(
            F.count(F.lit(1)).alias("_n"), F.avg(target).alias("_mean"),
            (F.var_pop(target) * F.count(F.lit(1))).alias("_m2"),
        ),
        [],
    ).select(F.col("target_fold").alias("fold"), F.col("mean").alias("_gm"), F.col("var").alias("_gv"))
    out = rows.join(glob, "fold", "left")
    for c in columns:
        per = labelled.groupBy(F.col(c).cast("long").alias("_code"), "fold").agg(
            F.count(F.lit(1)).alias("_n"), F.avg(target).alias("_mean"),
            (F.var_pop(target) * F.count(F.lit(1))).alias("_m2"),
        )
        stats = merged(per, ["_code"]).select(
            F.col("_code").alias(f"_k_{c}"), F.col("target_fold").alias(f"_f_{c}"),
            F.col("n").alias(f"_n_{c}"), F.col("mean").alias(f"_m_{c}"), F.col("var").alias(f"_v_{c}"),
        )
        cond = F.col(c).cast("long").eqNullSafe(F.col(f"_k_{c}")) & (F.col("fold") == F.col(f"_f_{c}"))
        out = out.join(stats, cond, "left")
        enc = _encoding(F.col(f"_n_{c}"), F.col(f"_m_{c}"), F.col(f"_v_{c}"), F.col("_gm"), F.col("_gv"))
        out = out.withColumn(f"{c}{suffix}", F.coalesce(enc, F.col("_gm"))).drop(
            f"_k_{c}", f"_f_{c}", f"_n_{c}", f"_m_{c}", f"_v_{c}"
        )
    return out.drop("_gm", "_gv")
