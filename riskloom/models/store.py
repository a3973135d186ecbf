"""Save and load a fitted model with its encoding, threshold and key.

A model directory contains MLlib's native files under ``classifier`` and three plain tables: ``saved_models``,
``model_inputs`` and, for boosted trees, ``tree_nodes``. The tables alone are enough to score and explain
a tree model; see :mod:`riskloom.models.trees`.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, when

from riskloom.models.fitting import FittedModel
from riskloom.operators.encoding import Encoding
from riskloom.plans.sizing import create_local_df
from riskloom.sources import files
from riskloom.sources.layouts import MODEL_INPUTS, SAVED_MODELS, TREE_NODES
from riskloom.sources.tables import read_table_from_dir, table_path, write_table


def save_model(
    spark: SparkSession, model: FittedModel, dataset: str, model_dir: str
) -> None:
    """Write the model to ``model_dir``, overwriting any existing one. ``saved_models`` is written last."""
    if is_saved(spark, model_dir):
        # Truncate the header first, so an interrupted save cannot pair the old header with the new trees.
        write_table(
            create_local_df(spark, [], SAVED_MODELS.schema),
            model_dir,
            SAVED_MODELS.name,
        )
    PipelineModel([model.classifier]).write().overwrite().save(
        f"{model_dir}/classifier"
    )
    write_table(
        model.encoding.to_frame(spark, dataset).coalesce(1),
        model_dir,
        MODEL_INPUTS.name,
    )
    write_table(
        _read_tree_nodes(spark, model, dataset, model_dir), model_dir, TREE_NODES.name
    )
    header = create_local_df(
        spark, [(dataset, model.model_key, 0.0, model.threshold)], SAVED_MODELS.schema
    )
    write_table(header, model_dir, SAVED_MODELS.name)


def is_saved(spark: SparkSession, model_dir: str) -> bool:
    return files.is_complete(spark, table_path(model_dir, SAVED_MODELS))


def has_classifier(spark: SparkSession, model_dir: str) -> bool:
    """Return whether MLlib's files exist. A tree model from another tool has only the tables."""
    return files.exists(spark, f"{model_dir}/classifier")


def load_header(spark: SparkSession, model_dir: str, dataset: str) -> dict:
    """Load the model key, base margin and threshold saved for ``dataset``."""
    header = (
        read_table_from_dir(spark, model_dir, SAVED_MODELS)
        .filter(col("dataset") == dataset)
        .first()
    )
    if header is None:
        raise LookupError(f"No model is saved for data set {dataset!r} in {model_dir}.")
    return header.asDict()


def load_encoding(spark: SparkSession, model_dir: str, dataset: str) -> Encoding:
    return Encoding.from_frame(
        read_table_from_dir(spark, model_dir, MODEL_INPUTS), dataset
    )


def load_model(spark: SparkSession, model_dir: str, dataset: str) -> FittedModel:
    """Load a model using only the files written by :func:`save_model`."""
    header = load_header(spark, model_dir, dataset)
    (classifier,) = PipelineModel.load(f"{model_dir}/classifier").stages
    return FittedModel(
        header["model_key"],
        load_encoding(spark, model_dir, dataset),
        classifier,
        header["threshold"],
    )


def _read_tree_nodes(
    spark: SparkSession, model: FittedModel, dataset: str, model_dir: str
) -> DataFrame:
    """Build the tree node table from the Parquet files that MLlib has just saved."""
    if not isinstance(model.classifier, GBTClassificationModel):
        return create_local_df(spark, [], TREE_NODES.schema)
    (trees_path,) = files.glob_paths(spark, f"{model_dir}/classifier/stages/*/data")
    nodes = spark.read.parquet(trees_path).select("treeID", "nodeData.*")
    weights = create_local_df(
        spark, enumerate(model.classifier.treeWeights), "treeID int, weight double"
    )
    is_leaf = col("leftChild") < 0
    cover = col("impurityStats")[0]
    split_value = get("split.leftCategoriesOrThreshold", 0)

    def with_leaf_default(value: Column, leaf_default: object) -> Column:
        return when(is_leaf, leaf_default).otherwise(value)

    return nodes.join(weights, "treeID").select(
        lit(dataset).alias("dataset"),
        col("treeID").alias("tree_no"),
        col("id").alias("node_no"),
        is_leaf.alias("is_leaf"),
        with_leaf_default(
            get(lit(model.encoding.features), "split.featureIndex"), ""
        ).alias("feature"),
        with_leaf_default(split_value, 0.0).alias("split_value"),
        col("leftChild").alias("left_no"),
        col("rightChild").alias("right_no"),
        # Missing values are imputed as 0 for the classifier, so they follow the same branch as 0.
        with_leaf_default(split_value >= 0, False).alias("missing_left"),
        # MLlib records gain per unit of weight, and its log-odds are twice the weighted sum of its trees.
        with_leaf_default(col("gain") * cover, 0.0).alias("gain"),
        cover.alias("cover"),
        when(is_leaf, 2 * col("weight") * col("prediction"))
        .otherwise(0.0)
        .alias("leaf_value"),
    )
