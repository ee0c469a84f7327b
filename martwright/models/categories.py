"""Text classification of products, so that uncategorised products can be included in reports."""

from datetime import date
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    floor,
    get,
    lit,
    log2,
    lower,
    split,
    transform,
)

from martwright.functions.text import normalize_text_or_null
from martwright.functions.times import timestamp_literal
from martwright.models.quality import write_quality_metrics
from martwright.sources.lake import Lake
from martwright.sources.scratch import materialize, create_small_df
from martwright.sources.tables import Location, Tables

CUTOFF = date(2023, 6, 1)
MODEL_TABLE = "model.product_category"
# Limits model size (one weight per category and hash bucket), because every task gets a copy.
MAX_WEIGHTS = 1 << 26
# Additive smoothing per hash bucket. A value of 1 would dominate a small category's token counts.
SMOOTHING = 0.1
# Prices are tokenised into log-scale bands, with this many bands per doubling.
PRICE_BANDS = 2


def product_category_model(
    spark: SparkSession,
    source: Location,
    target: str | None = None,
    cutoff: date = CUTOFF,
    hash_buckets: int = 1 << 16,
) -> DataFrame:
    """Train on categorised products created before ``cutoff`` and classify all other products.

    Uses naive Bayes on title, description, sizes and price. Tokens are hashed into ``hash_buckets``
    features with no minimum frequency. ``model.product_category`` stores the directory name of the
    fitted Spark ML model.
    """
    lake = Lake(spark, target)
    known_category = normalize_text_or_null("category")
    is_training = coalesce(
        known_category.isNotNull() & (col("created_at") < timestamp_literal(cutoff)),
        lit(False),
    )
    products = materialize(
        Tables(spark, source).products.select(
            "product_id",
            known_category.alias("known_category"),
            is_training.alias("teaches"),
            extract_product_words(),
        )
    )
    training_df = products.filter("teaches")
    inference_df = products.filter("NOT teaches")
    if training_df.isEmpty():
        predictions = inference_df.withColumn(
            "predicted_category", lit(None).cast("string")
        )
    else:
        model = _fit_and_store(training_df, lake, hash_buckets)
        predictions = materialize(predict_categories(model, inference_df).drop("words"))

    is_correct = (col("known_category") == col("predicted_category")).cast("int")
    metrics = predictions.agg(
        count(is_correct).alias("rows"), avg(is_correct).alias("accuracy")
    )
    write_quality_metrics(lake, "product_category", metrics)
    return predictions.select("product_id", "known_category", "predicted_category")


def extract_product_words() -> Column:
    """Build ``words``: the distinct tokens of each full text field, prefixed with the field name.

    Title and price get double weight, because descriptions contain many uninformative tokens.
    """

    def tokenize(text_col: str) -> Column:
        tokens = split(lower(coalesce(text_col, lit(""))), r"[^\p{L}\p{M}\p{N}]+")
        return transform(
            array_distinct(tokens), lambda token: concat(lit(f"{text_col}:"), token)
        )

    price_band = floor(log2("price") * PRICE_BANDS).cast("string")
    boosted_tokens = array_append(
        tokenize("title"), concat_ws(":", lit("price"), price_band)
    )
    return concat(
        boosted_tokens, boosted_tokens, tokenize("description"), tokenize("sizes")
    ).alias("words")


def predict_categories(model: PipelineModel, products: DataFrame) -> DataFrame:
    """Add ``predicted_category``. Requires the ``words`` column from ``extract_product_words``."""
    categories = lit(model.stages[0].labels)
    predicted_category = get(categories, col("prediction").cast("int")).alias(
        "predicted_category"
    )
    return model.transform(products).select(*products.columns, predicted_category)


def load_category_model(lake: Lake) -> PipelineModel:
    """Load the most recently fitted category model from the lake."""
    return PipelineModel.load(
        f"{lake.path(MODEL_TABLE)}/{lake.read(MODEL_TABLE).first().folder}"
    )


def _fit_and_store(
    training_df: DataFrame, lake: Lake, hash_buckets: int
) -> PipelineModel:
    num_categories = training_df.select("known_category").distinct().count()
    if num_categories * hash_buckets > MAX_WEIGHTS:
        raise ValueError(
            f"{num_categories} categories allow {MAX_WEIGHTS // num_categories} hash buckets"
        )
    stages = [
        StringIndexer(
            inputCol="known_category", outputCol="label", handleInvalid="keep"
        ),
        HashingTF(inputCol="words", outputCol="features", numFeatures=hash_buckets),
        NaiveBayes(smoothing=SMOOTHING),
    ]
    model = Pipeline(stages=stages).fit(training_df)
    model_dir = f"fitted-{uuid4().hex}"
    model.save(f"{lake.path(MODEL_TABLE)}/{model_dir}")
    lake.table(MODEL_TABLE).replace(
        create_small_df(lake.spark, [(model_dir,)], "folder string")
    )
    return model
