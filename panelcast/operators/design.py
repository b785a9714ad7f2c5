"""The model's design matrix: numeric, ordinal, date and target-encoded blocks.

``fit_design`` fits every transform on training rows only; ``apply_design``
adds one double column per design feature (and optionally an array of them)
to any rows. Names follow the blocks: the kept numeric features, then
``<column>_code`` for the categorical columns, ``month_number`` and ``year``,
then ``<code>_te``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.joining import broadcast_if_small
from panelcast.operators.preprocess import (
    ScalingState,
    apply_ordinal,
    apply_target_encoding,
    fit_ordinal,
    fit_scaling,
    fit_target_encoding,
)
from panelcast.sources.storage import materialize

DATE_PARTS = ("month_number", "year")


def date_part_columns(period: str = "period") -> dict:
    return {"month_number": F.month(period).cast("double"), "year": F.year(period).cast("double")}


@dataclass
class DesignState:
    """Everything fitted on the training rows that the design needs."""

    scaling: ScalingState
    vocab: DataFrame
    encodings: DataFrame
    global_mean: float | None
    categorical: list[str]
    codes: list[str]
    period: str

    @property
    def names(self) -> list[str]:
        return (
            self.scaling.kept
            + [f"{c}_code" for c in self.categorical]
            + list(DATE_PARTS)
            + [f"{c}_te" for c in self.codes]
        )


def fit_design(
    train: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    codes: Sequence[str],
    *,
    target: str = "amount",
    period: str = "period",
) -> DesignState:
    """Fit imputation, scaling, ordinal codes and target encodings on ``train``."""
    scaling = fit_scaling(train, numeric, date_part_columns(period))
    vocab = broadcast_if_small(materialize(fit_ordinal(train, categorical)))
    encodings, m = fit_target_encoding(train, codes, target)
    encodings = broadcast_if_small(materialize(encodings))
    return DesignState(scaling, vocab, encodings, m, list(categorical), list(codes), period)


def scale_numeric(df: DataFrame, state: DesignState, as_array: str, keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus one array of the imputed and scaled numeric features."""
    return df.select(*keep, F.array(*(state.scaling.scaled(c) for c in state.scaling.kept)).cast("array<double>").alias(as_array))


def apply_design_to_scaled(df: DataFrame, state: DesignState, scaled: str, as_array: str, keep: Sequence[str] = ()) -> DataFrame:
    """``apply_design`` as an array, for rows that bring the array ``scaled`` of ``scale_numeric``.

    Many rows share the numeric features of their group and month, so these can be
    scaled in the feature table and joined as one value. A row without them gets
    the scaled medians.
    """
    others = replace(state, scaling=replace(state.scaling, medians={}))
    rest = apply_design(df, others, as_array="_others", keep=list(dict.fromkeys([*keep, scaled])))
    medians = [(state.scaling.medians[c] - state.scaling.means[c]) / state.scaling.scales[c] for c in state.scaling.kept]
    numeric = F.coalesce(F.col(scaled), F.array(*map(F.lit, medians)).cast("array<double>"))
    return rest.select(*keep, F.concat(numeric, "_others").alias(as_array))


def apply_design(df: DataFrame, state: DesignState, *, as_array: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus one double column per design feature (or one array column)."""
    out = apply_ordinal(df, state.vocab, state.categorical)
    out = apply_target_encoding(out, state.encodings, state.codes, state.global_mean)
    dates = date_part_columns(state.period)
    cols = [state.scaling.scaled(c).alias(c) for c in state.scaling.kept]
    cols += [F.col(f"{c}_code").cast("double").alias(f"{c}_code") for c in state.categorical]
    cols += [state.scaling.scaled(name, dates[name]).alias(name) for name in DATE_PARTS]
    cols += [F.col(f"{c}_te").cast("double").alias(f"{c}_te") for c in state.codes]
    if as_array:
        return out.select(*keep, F.array(*cols).alias(as_array))
    return out.select(*keep, *cols)
