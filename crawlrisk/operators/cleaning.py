"""Select the feature columns of any labelled table and impute missing values."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from crawlrisk.functions.sql import literal, quoted

# Catalog columns suspected of label leakage, which must be excluded from every model.
LEAKY_FEATURES = (
    "domain",
    "urlsimilarityindex",
    "urlcharprob",
    "letterratioinurl",
    "noofotherspecialcharsinurl",
    "spacialcharratioinurl",
    "ishttps",
    "hastitle",
    "title",
    "domaintitlematchscore",
    "urltitlematchscore",
    "hasfavicon",
    "robots",
    "isresponsive",
    "hasdescription",
    "noofiframe",
    "hassocialnet",
    "hassubmitbutton",
    "hascopyrightinfo",
    "noofimage",
    "noofcss",
    "noofjs",
    "noofexternalref",
)
ID_COLUMNS = ("record_id", "row_id")
# Surrogate key for training tables whose other IDs are missing or duplicated.
EXAMPLE_ID = "example_id"
_NON_FEATURE_COLUMNS = (
    *ID_COLUMNS,
    EXAMPLE_ID,
    "url",
    "label",
    "status",
    "outcome",
    "file_name",
    "split",
)


def get_feature_columns(df: DataFrame) -> list[str]:
    """Return all column names except the IDs, `url`, `label` and job metadata such as `status`, in schema order."""
    return [name for name in df.columns if name.lower() not in _NON_FEATURE_COLUMNS]


def select_features_and_label(df: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Select the IDs, `label` and features into one DataFrame, as Spark has no row index to align separate ones."""
    return df.selectExpr(*map(quoted, [*ids, "label", *get_feature_columns(df)]))


def is_leaky_feature(name: str) -> bool:
    """Return whether a column name is in `LEAKY_FEATURES`, ignoring case."""
    return name.lower() in LEAKY_FEATURES


def drop_leaky_features(df: DataFrame) -> DataFrame:
    """Drop any columns listed in `LEAKY_FEATURES`."""
    return df.selectExpr(
        *(quoted(name) for name in df.columns if not is_leaky_feature(name))
    )


def split_columns_by_type(
    df: DataFrame, columns: Collection[str]
) -> tuple[list[str], list[str]]:
    """Split column names into (text, numeric). Booleans count as numeric, and other non-numeric types as text."""
    numeric_cols = {
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType | BooleanType)
    }
    return [name for name in columns if name not in numeric_cols], [
        name for name in columns if name in numeric_cols
    ]


def replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace the given columns with SQL expressions, preserving column order."""
    return df.selectExpr(
        *(
            (
                f"{expressions[name]} AS {quoted(name)}"
                if name in expressions
                else quoted(name)
            )
            for name in df.columns
        )
    )


def blank_to_null(df: DataFrame) -> DataFrame:
    """Normalize NaN and empty strings to null. Whitespace-only strings are preserved."""
    blank_literals = {
        "string": "''",
        "double": "double('NaN')",
        "float": "float('NaN')",
    }
    return replace_columns(
        df,
        {
            name: f"nullif({quoted(name)}, {blank_literals[dtype]})"
            for name, dtype in df.dtypes
            if dtype in blank_literals
        },
    )


def fill_zero(df: DataFrame) -> DataFrame:
    """Fill missing numbers with 0 and missing strings with '0', including `url` and `label` but not `ID_COLUMNS`."""
    fill_exprs = {
        field.name: f"coalesce({quoted(field.name)}, CAST(0 AS {field.dataType.simpleString()}))"
        for field in df.schema
        if field.name not in ID_COLUMNS
        and (
            isinstance(field.dataType, NumericType | BooleanType)
            or field.dataType.typeName() == "string"
        )
    }
    return replace_columns(blank_to_null(df), fill_exprs)


def fill_unknown(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Cast the columns to string and fill nulls with 'Unknown'."""
    return replace_columns(
        df, {name: f"coalesce(string({quoted(name)}), 'Unknown')" for name in columns}
    )


def compute_column_means(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Compute the mean of each column's finite values in one pass; None for a column with no finite values."""
    if not columns:
        return {}
    # Unpivot the columns, since one aggregate per column would generate more code than the JVM will compile.
    cast_exprs = ", ".join(f"double({quoted(name)})" for name in columns)
    values_df = df.selectExpr(
        f"posexplode(array({cast_exprs})) AS (column_no, value)"
    ).filter(_is_finite("value"))
    # If the sum overflows, fall back to averaging values scaled down by a power of two.
    scale = literal(2.0**64)
    avg_expr = (
        f"IF({_is_finite('avg(value)')}, avg(value), avg(value / {scale}) * {scale})"
    )
    # Clamp to [min, max] so that rounding error cannot make a constant column non-constant after imputation.
    clamped_mean = F.expr(f"least(greatest({avg_expr}, min(value)), max(value))")
    means = dict(values_df.groupBy("column_no").agg(clamped_mean).collect())
    return {name: means.get(index) for index, name in enumerate(columns)}


def impute_mean(df: DataFrame, means: Mapping[str, float | None]) -> DataFrame:
    """Cast the columns in `means` to double and replace null, NaN and infinite values with the given mean."""
    impute_exprs = {}
    for name, mean in means.items():
        value_expr = f"double({quoted(name)})"
        impute_exprs[name] = (
            f"IF({_is_finite(value_expr)}, {value_expr}, {'NULL' if mean is None else literal(mean)})"
        )
    return replace_columns(df, impute_exprs)


def _is_finite(expr: str) -> str:
    # Spark orders NaN above infinity, so one comparison rules out both.
    return f"abs({expr}) < double('inf')"
