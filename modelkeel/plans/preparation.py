"""Preprocessing steps from raw rows to feature vectors, each returning a DataFrame for inspection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from modelkeel.operators import categories, prepare
from modelkeel.operators.features import Preparation
from modelkeel.operators.ordering import deduplicate_by_keys
from modelkeel.operators.vocabulary import encoded
from modelkeel.session import background_jobs
from modelkeel.sources.tables import BATCH_COL, load_table, load_tables
from modelkeel.sources.versioned import VersionedTable
from modelkeel.sources.workspace import materialize, new_scratch_path, store
from modelkeel.spec import CHURN


def clean_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop ID columns and unbilled customers, impute total charges and cast the senior flag to string."""
    return prepare.clean_for_training(load_table(spark, data_dir, "train_data"))


def impute_batch_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each production record's features, imputing missing numeric values with the batch mean."""
    prod_df = load_table(spark, data_dir, "prod_data").select(
        "record_id", BATCH_COL, *CHURN.features
    )
    return prepare.impute_with_group_means(prod_df, CHURN.numeric, [BATCH_COL])


def profile_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile numeric columns before imputation: missing count, mean, stddev and range per dataset and batch."""
    train_df, pending_df, prod_df = (
        load_table(spark, data_dir, name).select(
            lit(name).alias("dataset"), BATCH_COL, *CHURN.numeric
        )
        for name in ("train_data", "untrained_data", "prod_data")
    )
    return prepare.profile_numeric_features(
        train_df.union(pending_df).union(prod_df), CHURN.numeric, ["dataset", BATCH_COL]
    )


def fit_category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save frequency-ordered category indexes for the categorical features and the label."""
    columns = [*CHURN.categorical, CHURN.label]
    counts_df = materialize(
        categories.category_counts(_load_trainable_rows(spark, data_dir), columns),
        "category-counts",
    )
    indexes_df = prepare.with_feature_names(
        categories.index_categories(counts_df), columns
    )
    return store(
        indexes_df.withColumnRenamed("feature", "column_name"),
        new_scratch_path(spark, "indexes"),
    )


def standardize_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return z-scores of the numeric training columns and save their means and standard deviations for reuse."""
    train_df = load_table(spark, data_dir, "train_data")
    moments = prepare.compute_column_moments(train_df, CHURN.numeric)
    scales_table = VersionedTable(
        spark,
        new_scratch_path(spark, "scales"),
        "feature string, mean double, deviation double",
    )
    scales_table.append_records(
        [
            (name, stats.mean, stats.deviation)
            for name, stats in moments.items()
            if stats.count
        ]
    )
    return prepare.standardize(train_df, moments).select(
        CHURN.id_column, "tenure", *[f"z_{name}" for name in moments]
    )


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled feature vectors for training, and save the fitted preprocessor and the unlabelled rows."""
    train_df = load_table(spark, data_dir, "train_data")
    output_dir = new_scratch_path(spark, "features")
    with background_jobs(spark) as submit:
        submit(
            store, train_df.where(~prepare.is_labelled()), f"{output_dir}/unlabelled"
        )
        preprocessor = Preparation.fit(train_df)
    preprocessor.save(spark, f"{output_dir}/preparation")
    return preprocessor.transform(train_df.where(prepare.is_trainable())).select(
        CHURN.id_column,
        preprocessor.vector().alias("features"),
        preprocessor.label_index().alias("label"),
    )


def encode_prod_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the preprocessor on the training set, save and reload it, then encode each production record."""
    train_df, prod_df = load_tables(spark, data_dir, "train_data", "prod_data")
    preprocessor_path = new_scratch_path(spark, "preparation")
    Preparation.fit(train_df).save(spark, preprocessor_path)
    preprocessor = Preparation.load(spark, preprocessor_path)
    encoded_df = preprocessor.transform(prod_df).select(
        "record_id", *map(encoded, CHURN.features)
    )
    return deduplicate_by_keys(encoded_df, ["record_id"]).select(
        "record_id",
        preprocessor.vector().alias("features"),
        preprocessor.vocabulary.n_unknown().alias("n_unknown"),
    )


def unseen_categories_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records with unseen categories, which the model encodes as unknown, per batch and feature."""
    prod_df = prepare.cast_flags_to_string(
        load_table(spark, data_dir, "prod_data"), CHURN.flags
    )
    return categories.unseen_categories(
        _load_trainable_rows(spark, data_dir), prod_df, CHURN.categorical, [BATCH_COL]
    )


def _load_trainable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    train_df = load_table(spark, data_dir, "train_data")
    return prepare.cast_flags_to_string(
        train_df.where(prepare.is_trainable()), CHURN.flags
    )
