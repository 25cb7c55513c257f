"""Cleaning of measure tables: column check, number parsing, completeness and
range filters, a per-measure quality report and a quarantine of dropped rows.

Everything is a projection or a filter over the input, so cleaning pipelines
into the scan with no shuffle; the only aggregations (funnel and quality
report) are global counts with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.numbers import parse_number, parse_number_strict
from larder.operators.partitioning import computed_once
from larder.presets import NUTRITION, MeasureSpec, TableSpec

# Status of one measure value, in the order the quality report lists them.
STATUSES = ("missing", "malformed", "nan", "below", "above", "valid")


def missing_columns(columns: Iterable[str], required: Iterable[str]) -> list[str]:
    """Required names absent from ``columns``: exact, case-sensitive, sorted."""
    present = set(columns)
    return sorted({name for name in required if name not in present})


def require_columns(df: DataFrame, required: Iterable[str], source: str = "input") -> DataFrame:
    """Return ``df`` unchanged, or raise naming every missing column (sorted).

    Runs no Spark job: only the schema is inspected.
    """
    missing = missing_columns(df.columns, required)
    if missing:
        raise ValueError(f"Input '{source}' is missing columns: {', '.join(missing)}")
    return df


def parse_measures(
    df: DataFrame,
    spec: TableSpec = NUTRITION,
    strict: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Project to ``keep`` + descriptive columns + measures parsed to doubles.

    Lenient mode turns malformed text into NULL.  Strict mode fails the job on
    the first malformed value, naming its column.
    """
    parse = (lambda m: parse_number_strict(m.name, m.name)) if strict else (
        lambda m: parse_number(m.name)
    )
    return computed_once(df, [*keep, *spec.meta], [parse(m).alias(m.name) for m in spec.measures])


def is_complete(features: Iterable[str]) -> Column:
    """True when no feature is NULL or NaN."""
    cond = F.lit(True)
    for name in features:
        c = F.col(name)
        cond = cond & c.isNotNull() & ~F.isnan(c)
    return cond


def in_bounds(measures: Iterable[MeasureSpec]) -> Column:
    """True when every bounded measure lies in its inclusive range."""
    cond = F.lit(True)
    for m in measures:
        c = F.col(m.name)
        if m.low is not None:
            cond = cond & (c >= F.lit(m.low))
        if m.high is not None:
            cond = cond & (c <= F.lit(m.high))
    return cond


def is_clean(spec: TableSpec = NUTRITION) -> Column:
    """The cleaning predicate over parsed measures: complete and in range.

    Completeness is always checked, since NaN compares above every number and
    would pass a measure without an upper bound.
    """
    return is_complete(spec.features) & in_bounds(spec.measures)


def drop_incomplete(df: DataFrame, features: Iterable[str]) -> DataFrame:
    """Keep rows whose features are all present and not NaN."""
    return df.where(is_complete(list(features)))


def clean(
    df: DataFrame,
    spec: TableSpec = NUTRITION,
    strict: bool = False,
    keep: Sequence[str] = (),
    source: str = "input",
) -> DataFrame:
    """The whole cleaning job: check columns, parse, drop incomplete and
    out-of-range rows.  Repeated rows are kept and nothing is imputed."""
    require_columns(df, [*keep, *spec.columns], source)
    return parse_measures(df, spec, strict, keep).where(is_clean(spec))


def row_funnel(parsed: DataFrame, spec: TableSpec = NUTRITION) -> DataFrame:
    """One row: rows before and after cleaning, counted in a single pass."""
    return parsed.agg(
        F.count(F.lit(1)).alias("rows_before_cleaning"),
        F.count_if(is_clean(spec)).alias("rows_after_cleaning"),
    )


def measure_status(raw: Column, parsed: Column, m: MeasureSpec) -> Column:
    """Which of :data:`STATUSES` a single measure value falls in."""
    status = (
        F.when(raw.isNull(), F.lit("missing"))
        .when(parsed.isNull(), F.lit("malformed"))
        .when(F.isnan(parsed), F.lit("nan"))
    )
    if m.low is not None:
        status = status.when(parsed < F.lit(m.low), F.lit("below"))
    if m.high is not None:
        status = status.when(parsed > F.lit(m.high), F.lit("above"))
    return status.otherwise(F.lit("valid"))


_PARSED = "{}__parsed"


def with_parsed(df: DataFrame, keep: Sequence[str], spec: TableSpec = NUTRITION) -> DataFrame:
    """``keep``, the raw measures, and each measure parsed once as
    ``<name>__parsed``, for expressions that need both."""
    return computed_once(
        df,
        [*keep, *spec.features],
        [parse_number(m.name).alias(_PARSED.format(m.name)) for m in spec.measures],
    )


def _status_of(m: MeasureSpec) -> Column:
    return measure_status(F.col(m.name), F.col(_PARSED.format(m.name)), m)


def feature_quality(df: DataFrame, spec: TableSpec = NUTRITION) -> DataFrame:
    """Per measure, how many values are missing, malformed, NaN, below, above
    or within bounds.  One scan, one global aggregate, then six rows."""
    statuses = with_parsed(df, [], spec).select(*[_status_of(m).alias(m.name) for m in spec.measures])
    counts = statuses.agg(
        *[
            F.count_if(F.col(m.name) == F.lit(s)).alias(f"{i}_{s}")
            for i, m in enumerate(spec.measures)
            for s in STATUSES
        ]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(m.name).alias("feature"),
                *[F.col(f"{i}_{s}").alias(s) for s in STATUSES],
            )
            for i, m in enumerate(spec.measures)
        ]
    )
    return counts.select(F.inline(rows))


def bad_features(spec: TableSpec = NUTRITION) -> Column:
    """Names of the measures that fail parsing, completeness or bounds, in
    declared order; empty for a clean row.  Reads the raw measures and their
    ``<name>__parsed`` columns (see :func:`with_parsed`)."""
    flagged = F.array(
        *[F.when(_status_of(m) != F.lit("valid"), F.lit(m.name)) for m in spec.measures]
    )
    return F.filter(flagged, lambda x: x.isNotNull())


def rejected_rows(
    df: DataFrame,
    spec: TableSpec = NUTRITION,
    keep: Sequence[str] = ("code",),
) -> DataFrame:
    """Quarantine: every row cleaning drops, with raw values and the measures
    that failed.  Row count equals rows before minus rows after cleaning."""
    return (
        with_parsed(df, [*keep, *spec.meta], spec)
        .select(*keep, *spec.meta, *spec.features, bad_features(spec).alias("bad_features"))
        .where(F.size("bad_features") > 0)
    )
