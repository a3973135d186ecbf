"""Scaling and one-hot encoding, fitted on one DataFrame and applied to others without refitting."""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import astuple, dataclass, fields, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    posexplode,
    struct,
    when,
)

from riskloom.functions.names import quoted_col, quoted
from riskloom.operators.quantiles import melt
from riskloom.plans.concurrency import run_concurrently
from riskloom.plans.sizing import collect_bounded, create_local_df
from riskloom.settings import LABEL, ROW_ID
from riskloom.sources.layouts import MODEL_INPUTS
from riskloom.sources.tables import require_columns

NUMERIC = "numeric"
CATEGORY = "category"
INFREQUENT = "infrequent"

# SQL aggregate expressions for each scaler's center and spread.
SCALERS = {
    "standard": ("avg(value)", "stddev_pop(value)"),
    "minmax": ("min(value)", "max(value) - min(value)"),
}


@dataclass(frozen=True)
class FeatureSet:
    """A model's feature columns and their encoding settings.

    Levels that occur less often than ``min_frequency`` (a fraction of rows if below 1, otherwise a count)
    are grouped into one infrequent indicator per column.
    """

    numeric: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()
    scaler: str = "standard"
    min_frequency: float | None = None

    def __post_init__(self):
        if self.scaler not in SCALERS:
            raise ValueError(
                f"Unknown scaler {self.scaler!r}; choose from {', '.join(SCALERS)}."
            )

    @classmethod
    def all_but_label(cls, df: DataFrame, label_col: str = LABEL) -> "FeatureSet":
        """Build a feature set from all columns except the ID and label, treating string columns as categorical."""
        types = {
            name: data_type
            for name, data_type in df.dtypes
            if name not in (ROW_ID, label_col)
        }
        categorical = tuple(name for name in types if types[name] == "string")
        return cls(
            tuple(name for name in types if name not in categorical), categorical
        )

    @property
    def columns(self) -> list[str]:
        return [*self.numeric, *self.categorical]

    def without(self, *columns: str) -> "FeatureSet":
        return replace(
            self,
            numeric=tuple(name for name in self.numeric if name not in columns),
            categorical=tuple(name for name in self.categorical if name not in columns),
        )

    def select(self, df: DataFrame, label_col: str = LABEL) -> DataFrame:
        """Select the ID, feature and label columns, raising an error if any is missing."""
        required_cols = [ROW_ID, *self.columns, label_col]
        require_columns(df, required_cols, "the feature table")
        return df.select(*map(quoted, required_cols))


@dataclass(frozen=True)
class ModelInput:
    """A single encoded feature.

    A ``numeric`` input is ``(value - center) / spread``. A ``category`` input is 1 where the string value equals
    ``category``. An ``infrequent`` input is 1 where all of its column's ``category`` inputs are 0.
    """

    feature: str
    source_column: str
    input_kind: str
    category: str = ""
    center: float = 0.0
    spread: float = 1.0


@dataclass(frozen=True)
class Encoding:
    """A model's ordered inputs. Applying the encoding is a projection and requires no join or shuffle."""

    inputs: tuple[ModelInput, ...]

    @classmethod
    def from_frame(cls, model_inputs: DataFrame, dataset: str) -> "Encoding":
        """Load the encoding for ``dataset`` from a table of model inputs."""
        rows = collect_bounded(
            model_inputs.filter(col("dataset") == dataset), "model inputs"
        )
        if not rows:
            raise LookupError(f"No model inputs are stored for data set {dataset!r}.")
        rows.sort(key=lambda row: row["input_no"])
        return cls(
            tuple(
                ModelInput(*(row[field.name] for field in fields(ModelInput)))
                for row in rows
            )
        )

    def to_frame(self, spark: SparkSession, dataset: str) -> DataFrame:
        rows = (
            (dataset, index, *astuple(model_input))
            for index, model_input in enumerate(self.inputs)
        )
        return create_local_df(spark, rows, MODEL_INPUTS.schema)

    @property
    def features(self) -> list[str]:
        return [model_input.feature for model_input in self.inputs]

    @property
    def column_names(self) -> list[str]:
        """Column names for the features. Spark is case-insensitive, so names differing only in case get a suffix."""
        return _make_names_unique(self.features, str.lower)

    @property
    def source_columns(self) -> list[str]:
        return list(
            dict.fromkeys(model_input.source_column for model_input in self.inputs)
        )

    def position(self, feature: str) -> int:
        if feature not in self.features:
            raise KeyError(f"{feature!r} is not an input of the model.")
        return self.features.index(feature)

    def of_column(self, source_column: str) -> "Encoding":
        """Return an encoding with only the inputs derived from ``source_column``."""
        return Encoding(
            tuple(
                model_input
                for model_input in self.inputs
                if model_input.source_column == source_column
            )
        )

    def check(self, df: DataFrame) -> None:
        require_columns(df, self.source_columns, "the rows to encode")

    def model_values(self, missing: float | None = None) -> list[Column]:
        """Return one encoded double column per input, replacing missing numeric values with ``missing``."""

        def scale_input(model_input: ModelInput) -> Column:
            scaled_sql = f"(double({quoted(model_input.source_column)}) - double('{model_input.center!r}')) / {model_input.spread!r}D"
            fallback_sql = "NULL" if missing is None else f"{missing!r}D"
            return expr(f"coalesce(nanvl({scaled_sql}, NULL), {fallback_sql})")

        return [
            (
                scale_input(model_input)
                if model_input.input_kind == NUMERIC
                else self._indicator(model_input)
            )
            for model_input in self.inputs
        ]

    def display_values(self) -> list[Column]:
        """Return one double column per input for display: numeric values unscaled, indicators as 0 or 1."""
        return Encoding(
            tuple(
                replace(model_input, center=0.0, spread=1.0)
                for model_input in self.inputs
            )
        ).model_values()

    def apply(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Select the ``keep`` columns followed by one encoded column per input, named after its feature."""
        self.check(df)
        return df.select(
            *keep,
            *(
                value.alias(name)
                for name, value in zip(self.column_names, self.model_values())
            ),
        )

    def _indicator(self, model_input: ModelInput) -> Column:
        string_value = quoted_col(model_input.source_column).cast("string")
        if model_input.input_kind == CATEGORY:
            return string_value.eqNullSafe(model_input.category).cast("double")
        column_inputs = self.of_column(model_input.source_column).inputs
        frequent_levels = [
            other.category for other in column_inputs if other.input_kind == CATEGORY
        ]
        return when(string_value.isin(frequent_levels), 0.0).otherwise(1.0)


def fit_encoding(df: DataFrame, features: FeatureSet) -> Encoding:
    """Fit an encoding on ``df``: numeric inputs first, then each categorical column's levels in code point order."""
    require_columns(df, features.columns, "the rows to fit the encoding on")
    numeric_inputs, categorical_inputs = run_concurrently(
        df.sparkSession,
        lambda: _fit_numeric(df, features),
        lambda: _fit_categorical(df, features),
    )
    inputs = [*numeric_inputs, *categorical_inputs]
    # Tree models reference inputs by name, so an indicator's name must not collide with another input's.
    names = _make_names_unique(model_input.feature for model_input in inputs)
    return Encoding(
        tuple(
            replace(model_input, feature=name)
            for model_input, name in zip(inputs, names)
        )
    )


def _fit_numeric(df: DataFrame, features: FeatureSet) -> list[ModelInput]:
    """Fit the scaler. Constant columns are only centered; all-null columns get a NaN center and scale to null."""
    if not features.numeric:
        return []
    center_sql, spread_sql = SCALERS[features.scaler]
    non_constant_sql = "min(value) < max(value)"
    stats_df = (
        melt(df, features.numeric)
        .groupBy("column_name")
        .agg(
            expr(
                f"IF({non_constant_sql}, {center_sql}, coalesce(min(value), double('nan')))"
            ),
            expr(f"IF({non_constant_sql}, {spread_sql}, 1)"),
        )
    )
    scaler_params = {name: params for name, *params in stats_df.collect()}
    return [
        ModelInput(name, name, NUMERIC, "", *scaler_params.get(name, (math.nan, 1.0)))
        for name in features.numeric
    ]


def _fit_categorical(df: DataFrame, features: FeatureSet) -> list[ModelInput]:
    """Fit one-hot indicators. Infrequent levels are grouped on the executors, so they need not fit in driver memory."""
    if not features.categorical:
        return []
    min_rows = features.min_frequency or 0
    if 0 < min_rows < 1:
        min_rows = math.ceil(Fraction(str(min_rows)) * df.count())
    frequent_or_null = when(col("n_rows") >= min_rows, col("category")).alias(
        "category"
    )
    levels_df = (
        level_counts(df, features.categorical)
        .select("source_column", frequent_or_null)
        .distinct()
    )
    level_rows = collect_bounded(
        levels_df, "category levels; set a minimum frequency to pool the rare ones"
    )

    inputs = []
    for column in features.categorical:
        levels = {
            row["category"] for row in level_rows if row["source_column"] == column
        }
        inputs += [
            ModelInput(f"{column}_{level}", column, CATEGORY, level)
            for level in sorted(levels - {None})
        ]
        if None in levels:
            inputs.append(ModelInput(f"{column}_{INFREQUENT}", column, INFREQUENT))
    return inputs


def _make_names_unique(
    names: Iterable[str], key: Callable[[str], str] = str
) -> list[str]:
    """Make names unique by appending underscores to any whose ``key`` collides with that of an earlier name."""
    names_by_key = {}
    for name in names:
        while key(name) in names_by_key:
            name += "_"
        names_by_key[key(name)] = name
    return list(names_by_key.values())


def level_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``source_column, category, n_rows`` for each distinct non-null value in ``columns``."""
    strings_df = df.select(*(quoted_col(name).cast("string") for name in columns))
    levels_df = strings_df.unpivot([], None, "source_column", "category").filter(
        col("category").isNotNull()
    )
    return levels_df.groupBy("source_column", "category").agg(
        count("*").alias("n_rows")
    )


def level_assignments(
    df: DataFrame, encoding: Encoding, columns: Sequence[str]
) -> DataFrame:
    """Return each level in ``columns`` with its row count and the indicator it maps to."""
    indicator_rows = [
        (
            column,
            model_input.category if model_input.input_kind == CATEGORY else None,
            model_input.feature,
            index,
        )
        for column in columns
        for index, model_input in enumerate(encoding.of_column(column).inputs)
    ]
    indicators_df = create_local_df(
        df.sparkSession,
        indicator_rows,
        "source_column string, category string, feature string, no int",
    )
    indicator = struct("feature", col("no").alias("indicator_no"))
    category_lookup = indicators_df.select(
        "source_column", "category", indicator.alias("own")
    )
    infrequent_lookup = indicators_df.filter(col("category").isNull()).select(
        "source_column", indicator.alias("pool")
    )
    return (
        level_counts(df, columns)
        .join(category_lookup, ["source_column", "category"], "left")
        .join(infrequent_lookup, "source_column", "left")
        .withColumns(
            {"infrequent": col("own").isNull(), "indicator": coalesce("own", "pool")}
        )
        .select("source_column", "category", "n_rows", "infrequent", "indicator.*")
    )


def encode_long_format(
    df: DataFrame, encoding: Encoding, keep: Sequence[str] = (ROW_ID,)
) -> DataFrame:
    """Encode rows in long format with both model and display values, omitting indicators that are 0."""
    encoding.check(df)
    value_pairs = arrays_zip(
        array(*encoding.model_values()).alias("model_value"),
        array(*encoding.display_values()).alias("display_value"),
    )
    is_numeric = get(
        lit([model_input.input_kind == NUMERIC for model_input in encoding.inputs]),
        "input_no",
    )
    return (
        df.select(*keep, posexplode(value_pairs).alias("input_no", "entry"))
        .filter(is_numeric | (col("entry.model_value") == 1))
        .select(
            *keep,
            "input_no",
            get(lit(encoding.features), "input_no").alias("feature"),
            "entry.*",
        )
    )
