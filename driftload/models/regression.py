"""Ridge regression on text and numeric features, saved as a full pipeline for later scoring."""

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    flatten,
    lit,
    pmod,
    transform,
    xxhash64,
    zeroifnull,
)

from driftload.functions.expressions import true_condition_names
from driftload.sources.scratch import stage, workspace

# Number of hash buckets for free text. Small enough for Spark to fit the weights in one pass.
_BUCKETS = 2_048
_MAX_VOCAB_SIZE = 2**31 - 1
_REG_PARAM = 0.001
_NUMBER_PREFIX = "number_"


def hash_words(words: Column) -> Column:
    """Hash each word into two buckets, so words that collide in one remain distinguishable."""

    def hash_to_buckets(word: Column) -> Column:
        return array(*(pmod(xxhash64(lit(n), word), lit(_BUCKETS)) for n in range(2)))

    return flatten(transform(words, hash_to_buckets)).cast("array<string>")


def with_features(
    df: DataFrame,
    text_features: Mapping[str, Column],
    numeric_features: Mapping[str, Column],
) -> DataFrame:
    """Add feature columns from named word arrays and numeric values, any of which may be null.

    Every word gets a weight, however rare, so pass free text through ``hash_words``. A null input
    adds a missing-value indicator token, so the model can learn the effect of its absence.
    """

    def prefix_tokens(name: str, values: Column) -> Column:
        prefixed = transform(values, lambda word: concat_ws("=", lit(name), word))
        return coalesce(prefixed, array(lit(name)))

    missing_indicators = true_condition_names(
        {name: value.isNull() for name, value in numeric_features.items()}
    )
    zero_filled = {
        _NUMBER_PREFIX + name: zeroifnull(v.cast("double"))
        for name, v in numeric_features.items()
    }
    tokens = concat(
        missing_indicators,
        *(prefix_tokens(name, values) for name, values in text_features.items()),
    )
    return df.withColumns({"words": tokens, **zero_filled})


def train(train_df: DataFrame, path: str) -> None:
    """Train a model to predict ``label`` from the features and save it to ``path``.

    The model adds an ``estimate`` column, clipped to the range of the training labels.
    """
    numeric_columns = [
        name for name in train_df.columns if name.startswith(_NUMBER_PREFIX)
    ]
    with workspace(train_df.sparkSession):
        train_df = stage(train_df.select("label", "words", *numeric_columns))
        min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
        if min_label is None:
            raise ValueError("There are no examples to learn from.")
        clip_expr = f"least(greatest(prediction, {min_label!r}D), {max_label!r}D)"
        stages = [
            CountVectorizer(
                inputCol="words",
                outputCol="used",
                vocabSize=_MAX_VOCAB_SIZE,
                binary=True,
            ),
            VectorAssembler(inputCols=["used", *numeric_columns], outputCol="features"),
            LinearRegression(regParam=_REG_PARAM),
            SQLTransformer(
                statement=f"SELECT *, {clip_expr} AS estimate FROM __THIS__"
            ),
        ]
        Pipeline(stages=stages).fit(train_df).save(path)


def score(features_df: DataFrame, path: str) -> DataFrame:
    """Add an ``estimate`` column to ``features_df`` using the model saved at ``path``."""
    return PipelineModel.load(path).transform(features_df)


def train_and_score(train_df: DataFrame, scoring_df: DataFrame, path: str) -> DataFrame:
    """Train and save a model, then score ``scoring_df``. Skip training if no rows need scoring."""
    if scoring_df.isEmpty():
        return scoring_df.withColumn("estimate", lit(None).cast("double"))
    train(train_df, path)
    return score(scoring_df, path)
