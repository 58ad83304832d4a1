"""Jobs that clean, encode and split the raw feature export into model inputs."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.columns import (
    FLAG_FEATURES,
    HOLDING_KEY,
    HOLDING_MONTH_KEY,
    LABEL_COLUMNS,
    LIVE_FEATURES,
    NUMERIC_FEATURES,
    TARGET_COLUMN,
)
from holdfast.functions.row_ids import row_id
from holdfast.functions.sql import all_not_null, literal, quoted
from holdfast.operators.cleaning import (
    deduplicate_and_materialize,
    fill_nulls,
    deduplicate_export,
    fit_treatments,
    apply_treatments,
    treatments_from_table,
    treatments_to_table,
    compute_fill_values,
)
from holdfast.operators.encoding import (
    MANY_VALUES,
    Encoding,
    column_role,
    learn_encoding,
    ordered_code,
    screen_types,
    screened_columns,
    with_indicator_arrays,
)
from holdfast.operators.frames import aggregate, melt, select_columns, create_small_df
from holdfast.operators.profiling import count_distinct_values
from holdfast.operators.quantiles import estimate_quantiles, medians
from holdfast.operators.splits import (
    in_training_window,
    newest_month,
    split_by_parent,
    split_by_time_and_parent,
    with_latest_month,
)
from holdfast.operators.vocabulary import encode_sparse, fit_vocabulary
from holdfast.session import run_concurrently
from holdfast.settings import (
    EXCLUDED_COLUMNS,
    ID_COLUMNS,
    ENCODING_EXCLUDED_COLUMNS,
    ORDINAL_ENCODINGS,
    OUT_OF_TIME,
    OUT_OF_TIME_START,
    STUDY_START,
)
from holdfast.sources.csv_files import read_export, with_inferred_types
from holdfast.sources.storage import resolve_output_folder
from holdfast.sources.tables import SCHEMAS, materialize, read_table, write_table
from holdfast.sources.versions import write_bundle

log = logging.getLogger(__name__)

NOMINAL_CATEGORIES = ("contract_type", "product_family", "sector")
IMPUTED_CATEGORIES = ("sector", "company_size", "nps_class")
OUTLIER_PRONE_FEATURES = (
    "discount_pct",
    "l3m_delta_usage_pct",
    "l12m_delta_usage_pct",
    "monthly_delta_upsell",
    "ltm_delta_upsell",
    "ltm_upsell_downsell_pct",
    "l3m_tickets_green",
    "first_delta_arr_pct",
    "l12m_interactions_change",
    "renewal_lag_months",
    "monthly_delta_arr_pct",
)
# The median, plus the lower and upper quantiles of every winsorization level in use.
QUANTILE_LEVELS_PER_MILLE = (5, 10, 50, 100, 500, 900, 950, 990, 995)
HIGH_CARDINALITY_CATEGORIES = (
    "account_manager",
    "child_id",
    "industry",
    "parent_id",
    "product_group",
)


def _filter_study_rows(export: DataFrame) -> DataFrame:
    return export.where(
        f"month_start >= {literal(STUDY_START)} AND {all_not_null(HOLDING_KEY)}"
    )


def load_unimputed_study_rows(
    spark: SparkSession, data_dir: str, features: Sequence[str]
) -> DataFrame:
    """Materialize the study rows with IDs, target and the given features, deduplicated by holding and month."""
    export = read_table(spark, data_dir, "feature_export")
    study_df = select_columns(
        _filter_study_rows(export),
        "line_no",
        *HOLDING_MONTH_KEY,
        TARGET_COLUMN,
        *features,
    )
    return materialize(deduplicate_export(study_df).drop("dropped_rows"))


def study_rows(
    spark: SparkSession, data_dir: str, features: Sequence[str]
) -> DataFrame:
    """Load the study rows and impute nulls in the given features with their medians."""
    study_df = load_unimputed_study_rows(spark, data_dir, features)
    return fill_nulls(study_df, medians(study_df, features))


def infer_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export column's role from its data type and exact distinct count."""
    export = read_table(spark, data_dir, "feature_export")
    records = []
    for field, distinct_count in zip(
        export.schema, count_distinct_values(export).values()
    ):
        role = column_role(field, distinct_count)
        is_high_cardinality = role == "one_hot" and distinct_count > MANY_VALUES
        records.append(
            {
                "column_name": field.name,
                "distinct_count": distinct_count,
                "role": role,
                "many_values": is_high_cardinality,
            }
        )
    return create_small_df(
        spark,
        records,
        "column_name string, distinct_count bigint, role string, many_values boolean",
    )


def dedupe_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first row per holding and month, with its string row ID and the number of duplicates dropped."""
    output_columns = (*HOLDING_MONTH_KEY, "l12m_credit_notes", TARGET_COLUMN)
    deduped_df = deduplicate_and_materialize(
        select_columns(
            read_table(spark, data_dir, "feature_export"), "line_no", *output_columns
        )
    )
    return deduped_df.selectExpr(
        "line_no", f"{row_id()} AS row_id", *output_columns, "dropped_rows"
    )


def one_hot_categories(
    spark: SparkSession, data_dir: str, *, columns: Sequence[str] = NOMINAL_CATEGORIES
) -> DataFrame:
    """One-hot encode nominal columns, with one indicator per distinct value in the export."""
    encoded = with_indicator_arrays(
        read_table(spark, data_dir, "feature_export"), columns
    )
    return select_columns(encoded, "line_no", "indicators", "active_names")


def encode_wide_categories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    columns: Sequence[str] = HIGH_CARDINALITY_CATEGORIES,
    vocabulary_dir: str | None = None,
) -> DataFrame:
    """Encode high-cardinality categorical columns as sparse indicators for every row of the export.

    The vocabulary is fitted on the months before the out-of-time test and saved as the ``vocabulary`` table.
    Set ``vocabulary_dir`` to a previous run's output directory to reuse its vocabulary and indices.
    """
    export = read_table(spark, data_dir, "feature_export")
    if not vocabulary_dir:
        train_df = export.where(f"month_start < {literal(OUT_OF_TIME_START)}")
        vocabulary_dir = resolve_output_folder(spark, output_dir)
        write_table(fit_vocabulary(train_df, columns), vocabulary_dir, "vocabulary")
    return encode_sparse(
        export, read_table(spark, vocabulary_dir, "vocabulary"), columns, "line_no"
    )


def encode_ordered_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode company size and NPS class, and count the unmapped values in each profile row."""
    code_exprs = (f"{ordered_code(name)} AS {name}_code" for name in ORDINAL_ENCODINGS)
    unmapped_expr = " + ".join(
        f"int({name} IS NOT NULL AND {ordered_code(name)} IS NULL)"
        for name in ORDINAL_ENCODINGS
    )
    return read_table(spark, data_dir, "customer_profile").selectExpr(
        "load_id", *code_exprs, f"{unmapped_expr} AS unmapped"
    )


def impute_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in the export with exact medians for numeric features and modes for categorical features."""
    categorical_columns = (*FLAG_FEATURES, *IMPUTED_CATEGORIES)
    export = select_columns(
        read_table(spark, data_dir, "feature_export"),
        "line_no",
        *NUMERIC_FEATURES,
        *categorical_columns,
    )
    return fill_nulls(
        export, compute_fill_values(export, NUMERIC_FEATURES, categorical_columns)
    )


def clip_and_winsorize(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = OUTLIER_PRONE_FEATURES,
) -> DataFrame:
    """Clip features that have outlier rules to their valid ranges, then winsorize them at exact quantiles."""
    export = select_columns(
        read_table(spark, data_dir, "feature_export"), "line_no", *features
    )
    return apply_treatments(export, fit_treatments(export, features, fill_gaps=False))


def approx_fill_and_cap_limits(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each numeric feature's median and winsorization limits within the given relative rank error."""
    export = read_table(spark, data_dir, "feature_export")
    return estimate_quantiles(
        export, NUMERIC_FEATURES, QUANTILE_LEVELS_PER_MILLE, rank_error
    )


def screen_column_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check which features are usable as numeric columns, then cast and save those as ``numeric_matrix``."""
    export = read_table(spark, data_dir, "feature_export")
    passthrough_columns = ("line_no", *HOLDING_MONTH_KEY, "first_month", *LABEL_COLUMNS)
    screening_results = screen_types(export.drop(*passthrough_columns))
    numeric_df = export.selectExpr(
        *passthrough_columns, *screened_columns(screening_results)
    )
    write_table(numeric_df, resolve_output_folder(spark, output_dir), "numeric_matrix")
    counts_ddl = "filled_count bigint, uncastable_count bigint, fractional_count bigint"
    return create_small_df(
        spark, screening_results, f"column_name string, {counts_ddl}, verdict string"
    )


def newest_month_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the latest month's rows as the scoring holdout, and flag rows old enough to have known labels."""
    return with_latest_month(read_table(spark, data_dir, "feature_export")).selectExpr(
        "line_no",
        "month_start",
        "newest_month",
        "if(month_start = newest_month, 'newest', 'history') AS dataset",
        f"{in_training_window('newest_month')} AS in_training_window",
    )


def customer_group_split(
    spark: SparkSession, data_dir: str, *, seed: int = 0
) -> DataFrame:
    """Assign a random 20% of customers, with all their rows, to the test set."""
    export = select_columns(
        read_table(spark, data_dir, "feature_export"), "line_no", "parent_id"
    )
    return split_by_parent(export, ["test"], seed, stratified=False).drop(
        "ever_churned"
    )


def stratified_nested_split(
    spark: SparkSession, data_dir: str, *, seed: int = 0
) -> DataFrame:
    """Split customers into train, validation and test sets, stratified by whether they ever churned."""
    split_df = split_by_parent(
        read_table(spark, data_dir, "feature_export"), ["test", "validation"], seed
    )
    return select_columns(split_df, "line_no", "parent_id", "ever_churned", "dataset")


def apply_training_preparation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit fill values and caps on the training window and apply them to the latest month.

    They are saved as ``treatments`` and applied from that table, so scoring uses the same preprocessing as training.
    """
    export = with_latest_month(read_table(spark, data_dir, "feature_export"))
    treatments = fit_treatments(
        export.where(in_training_window("newest_month")), LIVE_FEATURES, fill_gaps=True
    )
    treatments_df = write_table(
        treatments_to_table(spark, treatments),
        resolve_output_folder(spark, output_dir),
        "treatments",
    )
    feature_exprs = (
        {
            "feature": literal(treatment.feature),
            "feature_value": treatment.sql(),
            **{
                name: f"double({literal(getattr(treatment, name))})"
                for name in treatments_df.columns[1:]
            },
        }
        for treatment in treatments_from_table(treatments_df)
    )
    return melt(export.where("month_start = newest_month"), ["line_no"], feature_exprs)


def prepare_export(
    export: DataFrame, output_dir: str, seed: int, newest_only: bool = False
) -> tuple[DataFrame, Encoding, DataFrame]:
    """Prepare an export with arbitrary features; return the deduplicated rows, their encoding and ``prepared``.

    Overwrites three tables: ``prepared`` (wide format, partitioned by ``dataset`` into train, test and out-of-time
    sets), ``features`` (feature-to-column mapping) and ``dropped_columns`` (the reason each column was dropped).
    """
    spark = export.sparkSession
    deduped_df = deduplicate_and_materialize(_filter_study_rows(export)).drop(
        "dropped_rows"
    )
    encoding = learn_encoding(deduped_df)
    for name, reason in encoding.dropped.items():
        log.warning("column %s is no feature: %s", name, reason)

    holdout_range = (newest_month(deduped_df),) * 2 if newest_only else OUT_OF_TIME
    split_df = split_by_time_and_parent(deduped_df, ["test"], holdout_range, seed)
    wide_df = encoding.apply(
        split_df,
        [
            f"{row_id()} AS row_id",
            "line_no",
            *HOLDING_MONTH_KEY,
            TARGET_COLUMN,
            "dataset",
        ],
    )
    features = (
        {"feature": name, "column_name": column}
        for name, column in encoding.columns().items()
    )
    dropped_columns = (
        {"column_name": name, "reason": reason}
        for name, reason in encoding.dropped.items()
    )
    metadata_tables = {
        "features": create_small_df(
            spark, features, "feature string, column_name string"
        ),
        "dropped_columns": create_small_df(
            spark, dropped_columns, "column_name string, reason string"
        ),
    }
    prepared_df, _ = run_concurrently(
        spark,
        partial(write_table, wide_df, output_dir, "prepared", ["dataset"]),
        partial(write_bundle, spark, metadata_tables, output_dir),
    )
    return deduped_df, encoding, prepared_df


def prepare_model_inputs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = 0,
    newest_only: bool = False,
) -> DataFrame:
    """Encode and impute the study rows, and split them by time and customer.

    The out-of-time set is the study's fixed date range or, with ``newest_only``, the latest month. Overwrites the
    tables ``prepared``, ``features`` and ``dropped_columns``, and returns one row per ``line_no`` and feature.
    """
    export = read_table(spark, data_dir, "feature_export")
    _, encoding, prepared_df = prepare_export(
        export, resolve_output_folder(spark, output_dir), seed, newest_only
    )
    context_columns = ("parent_id", "month_start", TARGET_COLUMN, "dataset")
    feature_columns = encoding.columns()
    feature_exprs = (
        {"feature": literal(name), "feature_value": quoted(column)}
        for name, column in feature_columns.items()
    )
    return select_columns(
        melt(prepared_df, ["line_no", *context_columns], feature_exprs),
        "line_no",
        "feature",
        "feature_value",
        *context_columns,
    )


def read_feature_files(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read a CSV feature export, using declared types for fixed-role columns and inferring the rest."""
    fixed_role_columns = {
        *ID_COLUMNS,
        *HOLDING_KEY,
        *LABEL_COLUMNS,
        *EXCLUDED_COLUMNS,
        *ENCODING_EXCLUDED_COLUMNS,
        *ORDINAL_ENCODINGS,
    }
    declared_schema = StructType.fromDDL(SCHEMAS["feature_export"])
    known_types = {
        field.name: field.dataType.simpleString()
        for field in declared_schema
        if field.name in fixed_role_columns
    }
    return with_inferred_types(read_export(spark, export_dir), known_types)


def onboard_new_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, seed: int = 0
) -> DataFrame:
    """Ingest a CSV export from ``data_dir`` that has columns outside the declared schema.

    Uses the same preparation and output tables as ``prepare_model_inputs``. Returns each existing or new feature
    with its source column, role, number of imputed values, and mean over churn and non-churn rows.
    """
    deduped_df, encoding, _ = prepare_export(
        read_feature_files(spark, data_dir),
        resolve_output_folder(spark, output_dir),
        seed,
    )
    feature_exprs = (
        {
            "feature": literal(name),
            "value": f"double({encoding.features[name]})",
            "missing": f"{raw_expr} IS NULL",
        }
        for name, (_, _, raw_expr) in encoding.sources.items()
    )
    stats_df = aggregate(
        melt(
            deduped_df.where(f"month_start <= {literal(OUT_OF_TIME[1])}"),
            [TARGET_COLUMN],
            feature_exprs,
        ),
        ["feature"],
        filled_rows="count_if(missing AND value IS NOT NULL)",
        churn_mean=f"avg(value) FILTER (WHERE {TARGET_COLUMN} = 1)",
        other_mean=f"avg(value) FILTER (WHERE {TARGET_COLUMN} = 0)",
    )
    sources = (
        dict(feature=name, source_column=source[0], role=source[1])
        for name, source in encoding.sources.items()
    )
    metadata_df = create_small_df(
        spark, sources, "feature string, source_column string, role string"
    )
    return metadata_df.join(stats_df, "feature", "left").fillna(0, ["filled_rows"])
